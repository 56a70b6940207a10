WITH m AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value,
           CASE WHEN json_valid(value) THEN value END AS jv FROM trip_messages
),
c AS (
    SELECT "partition", "offset", arrival_ts, value, jv,
           coalesce(json_type(jv) = 'OBJECT', false) AS is_object,
           coalesce(json_extract_string(jv, '$.driver_id'), 'unknown') AS driver_id,
           json_extract_string(jv, '$.driver_id') AS driver_key,
           coalesce(json_extract_string(jv, '$.passenger_id'), 'unknown') AS passenger_id,
           coalesce(json_extract_string(jv, '$.start_location_id'), 'unknown') AS h3_region,
           CASE WHEN json_type(jv, '$.start_time') = 'VARCHAR' THEN coalesce(try_strptime(json_extract_string(jv, '$.start_time'), '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(json_extract_string(jv, '$.start_time'), '%Y-%m-%dT%H:%M:%S')) END AS start_time,
           CASE WHEN json_type(jv, '$.duration_min') IS NULL OR json_type(jv, '$.duration_min') = 'NULL' THEN 0.0
                WHEN json_type(jv, '$.duration_min') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.duration_min') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.duration_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                     CASE WHEN isnan(CAST(json_extract(jv, '$.duration_min') AS DOUBLE)) THEN 0.0 WHEN isinf(CAST(json_extract(jv, '$.duration_min') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.duration_min') AS DOUBLE) END
                WHEN json_type(jv, '$.duration_min') = 'VARCHAR' THEN
                     CASE WHEN json_extract_string(jv, '$.duration_min') = '' THEN 0.0
                          WHEN trim(json_extract_string(jv, '$.duration_min')) = 'NaN' THEN 0.0
                          WHEN regexp_matches(json_extract_string(jv, '$.duration_min'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.duration_min')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.duration_min')) AS DOUBLE)
                     END
                WHEN json_type(jv, '$.duration_min') = 'ARRAY' AND CAST(json_extract(jv, '$.duration_min') AS VARCHAR) = '[]' THEN 0.0
                WHEN json_type(jv, '$.duration_min') = 'OBJECT' AND CAST(json_extract(jv, '$.duration_min') AS VARCHAR) = '{}' THEN 0.0
           END AS duration_min,
           CASE WHEN json_type(jv, '$.distance_km') IS NULL OR json_type(jv, '$.distance_km') = 'NULL' THEN 0.0
                WHEN json_type(jv, '$.distance_km') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.distance_km') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.distance_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                     CASE WHEN isnan(CAST(json_extract(jv, '$.distance_km') AS DOUBLE)) THEN 0.0 WHEN isinf(CAST(json_extract(jv, '$.distance_km') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.distance_km') AS DOUBLE) END
                WHEN json_type(jv, '$.distance_km') = 'VARCHAR' THEN
                     CASE WHEN json_extract_string(jv, '$.distance_km') = '' THEN 0.0
                          WHEN trim(json_extract_string(jv, '$.distance_km')) = 'NaN' THEN 0.0
                          WHEN regexp_matches(json_extract_string(jv, '$.distance_km'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.distance_km')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.distance_km')) AS DOUBLE)
                     END
                WHEN json_type(jv, '$.distance_km') = 'ARRAY' AND CAST(json_extract(jv, '$.distance_km') AS VARCHAR) = '[]' THEN 0.0
                WHEN json_type(jv, '$.distance_km') = 'OBJECT' AND CAST(json_extract(jv, '$.distance_km') AS VARCHAR) = '{}' THEN 0.0
           END AS distance_km,
           CASE WHEN json_type(jv, '$.price') IS NULL OR json_type(jv, '$.price') = 'NULL' THEN 0.0
                WHEN json_type(jv, '$.price') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(jv, '$.price') AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END
                WHEN json_type(jv, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                     CASE WHEN isnan(CAST(json_extract(jv, '$.price') AS DOUBLE)) THEN 0.0 WHEN isinf(CAST(json_extract(jv, '$.price') AS DOUBLE)) THEN NULL ELSE CAST(json_extract(jv, '$.price') AS DOUBLE) END
                WHEN json_type(jv, '$.price') = 'VARCHAR' THEN
                     CASE WHEN json_extract_string(jv, '$.price') = '' THEN 0.0
                          WHEN trim(json_extract_string(jv, '$.price')) = 'NaN' THEN 0.0
                          WHEN regexp_matches(json_extract_string(jv, '$.price'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND NOT isinf(CAST(trim(json_extract_string(jv, '$.price')) AS DOUBLE)) THEN CAST(trim(json_extract_string(jv, '$.price')) AS DOUBLE)
                     END
                WHEN json_type(jv, '$.price') = 'ARRAY' AND CAST(json_extract(jv, '$.price') AS VARCHAR) = '[]' THEN 0.0
                WHEN json_type(jv, '$.price') = 'OBJECT' AND CAST(json_extract(jv, '$.price') AS VARCHAR) = '{}' THEN 0.0
           END AS price
    FROM m
),
r AS (
    SELECT *, CASE WHEN NOT is_object THEN 'not_object'
                   WHEN duration_min IS NULL OR distance_km IS NULL OR price IS NULL THEN 'bad_measure' END AS reason
    FROM c
)
SELECT "partition", "offset", arrival_ts, driver_id, passenger_id, h3_region, start_time, duration_min, distance_km, price
FROM r WHERE reason IS NULL
