WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value FROM aggregated_messages
    WHERE topic IN ('aggregated.driver', 'aggregated.passenger', 'aggregated.vehicle_type', 'aggregated.h3')
),
o AS (
    SELECT *, split_part(topic, '.', 2) AS entity_type FROM m
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
r AS (
    SELECT topic, "partition", "offset", arrival_ts, entity_type,
           CASE entity_type WHEN 'driver' THEN json_extract_string(value, '$.driver_id')
                            WHEN 'passenger' THEN json_extract_string(value, '$.passenger_id')
                            WHEN 'vehicle_type' THEN json_extract_string(value, '$.vehicle_type')
                            ELSE json_extract_string(value, '$.h3_region') END AS entity_id,
           CASE WHEN json_type(value, '$.trip_count') IS NULL OR json_type(value, '$.trip_count') = 'NULL' THEN 0.0
                WHEN json_type(value, '$.trip_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.trip_count') AS DOUBLE)
                WHEN json_type(value, '$.trip_count') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.trip_count'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN CAST(trim(json_extract_string(value, '$.trip_count')) AS DOUBLE)
           END AS trip_count_d,
           CASE WHEN json_type(value, '$.avg_duration') IS NULL OR json_type(value, '$.avg_duration') = 'NULL' THEN 0.0
                WHEN json_type(value, '$.avg_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.avg_duration') AS DOUBLE)
                WHEN json_type(value, '$.avg_duration') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.avg_duration'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN CAST(trim(json_extract_string(value, '$.avg_duration')) AS DOUBLE)
           END AS avg_duration,
           CASE WHEN json_type(value, '$.total_distance') IS NULL OR json_type(value, '$.total_distance') = 'NULL' THEN 0.0
                WHEN json_type(value, '$.total_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.total_distance') AS DOUBLE)
                WHEN json_type(value, '$.total_distance') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.total_distance'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN CAST(trim(json_extract_string(value, '$.total_distance')) AS DOUBLE)
           END AS total_distance,
           CASE WHEN json_type(value, '$.total_revenue') IS NULL OR json_type(value, '$.total_revenue') = 'NULL' THEN 0.0
                WHEN json_type(value, '$.total_revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.total_revenue') AS DOUBLE)
                WHEN json_type(value, '$.total_revenue') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.total_revenue'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN CAST(trim(json_extract_string(value, '$.total_revenue')) AS DOUBLE)
           END AS total_revenue
    FROM o
),
dec AS (
    SELECT topic, "partition", "offset", arrival_ts, entity_type, entity_id, CAST(trunc(trip_count_d) AS BIGINT) AS trip_count,
           avg_duration, total_distance, total_revenue
    FROM r
    WHERE entity_id IS NOT NULL AND trip_count_d IS NOT NULL AND avg_duration IS NOT NULL
      AND total_distance IS NOT NULL AND total_revenue IS NOT NULL
)
SELECT entity_type, entity_id, sum(trip_count) AS trip_count,
       CASE WHEN sum(trip_count) <> 0 THEN sum(avg_duration * trip_count) / sum(trip_count) END AS avg_duration,
       sum(total_distance) AS total_distance, sum(total_revenue) AS total_revenue
FROM dec GROUP BY entity_type, entity_id
