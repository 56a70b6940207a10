WITH m AS (SELECT DISTINCT "partition", "offset", value, CASE WHEN json_valid(value) THEN value END AS jv FROM trip_messages)
SELECT "partition", "offset",
       coalesce(CASE WHEN json_type(jv, '$.duration_min') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.duration_min') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.duration_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN isnan(CAST(json_extract(jv, '$.duration_min') AS DOUBLE)) OR isinf(CAST(json_extract(jv, '$.duration_min') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.duration_min') AS DOUBLE) END
                WHEN json_type(jv, '$.duration_min') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.duration_min'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.duration_min')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.duration_min')) AS DOUBLE)
           END, 0.0) AS duration_min,
       coalesce(CASE WHEN json_type(jv, '$.distance_km') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.distance_km') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.distance_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN isnan(CAST(json_extract(jv, '$.distance_km') AS DOUBLE)) OR isinf(CAST(json_extract(jv, '$.distance_km') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.distance_km') AS DOUBLE) END
                WHEN json_type(jv, '$.distance_km') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.distance_km'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.distance_km')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.distance_km')) AS DOUBLE)
           END, 0.0) AS distance_km,
       coalesce(CASE WHEN json_type(jv, '$.price') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.price') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN isnan(CAST(json_extract(jv, '$.price') AS DOUBLE)) OR isinf(CAST(json_extract(jv, '$.price') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.price') AS DOUBLE) END
                WHEN json_type(jv, '$.price') = 'VARCHAR' AND regexp_matches(json_extract_string(jv, '$.price'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.price')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.price')) AS DOUBLE)
           END, 0.0) AS price
FROM m WHERE coalesce(json_type(jv) = 'OBJECT', false)
