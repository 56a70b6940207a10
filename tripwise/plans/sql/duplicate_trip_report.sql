WITH m AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value,
           CASE WHEN json_valid(value) THEN value END AS jv FROM trip_messages
),
t AS (
    SELECT CAST(json_extract(jv, '$.trip_id') AS BIGINT) AS trip_id, arrival_ts, value FROM m
    WHERE coalesce(json_type(jv) = 'OBJECT', false) AND json_type(jv, '$.trip_id') IN ('BIGINT', 'UBIGINT')
)
SELECT trip_id, count(*) AS messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(DISTINCT value) = 1 AS same_payload
FROM t GROUP BY trip_id HAVING count(*) >= 2
