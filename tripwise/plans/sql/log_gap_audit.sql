WITH log AS (
  SELECT 'raw' AS layer, 'trips_stream' AS topic, "partition", "offset", arrival_ts FROM trip_messages
  UNION ALL SELECT 'enriched', topic, "partition", "offset", arrival_ts FROM enriched_messages
  UNION ALL SELECT 'aggregated', topic, "partition", "offset", arrival_ts FROM aggregated_messages
), positions AS (
  SELECT layer, topic, "partition", "offset", MIN(arrival_ts) AS first_arrival, MAX(arrival_ts) AS last_arrival, COUNT(*) AS n
  FROM log GROUP BY ALL
), runs AS (
  SELECT *, "offset" - ROW_NUMBER() OVER (PARTITION BY layer, topic, "partition" ORDER BY "offset") AS run FROM positions
), ranges AS (
  SELECT layer, topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
         MIN(first_arrival) AS first_arrival, MAX(last_arrival) AS last_arrival, CAST(SUM(n) - COUNT(*) AS BIGINT) AS rereads
  FROM runs GROUP BY layer, topic, "partition", run
)
SELECT layer, topic, "partition", first_offset, last_offset,
       first_offset - LAG(last_offset) OVER (PARTITION BY layer, topic, "partition" ORDER BY first_offset) - 1 AS missing_before,
       first_arrival, last_arrival, rereads
FROM ranges
