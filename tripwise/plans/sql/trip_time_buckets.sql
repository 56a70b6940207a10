WITH a AS (SELECT min(timezone('UTC', start_time)) AS t0 FROM trips),
b AS (
    SELECT CAST(floor((epoch_us(timezone('UTC', start_time)) - epoch_us(a.t0)) / 300000000.0) AS BIGINT) AS bucket,
           timezone('UTC', start_time) AS st, trip_id, a.t0
    FROM trips, a WHERE start_time IS NOT NULL
)
SELECT bucket, make_timestamp(epoch_us(t0) + bucket * 300000000) AS bucket_start, count(*) AS trip_count,
       first(trip_id ORDER BY st, trip_id) AS first_trip_id
FROM b GROUP BY bucket, t0
