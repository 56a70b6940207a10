WITH t AS (
    SELECT trip_id,
           coalesce(driver_id, 'unknown') AS driver_id,
           coalesce(passenger_id, 'unknown') AS passenger_id,
           coalesce(CAST(start_location_id AS VARCHAR), 'unknown') AS h3_region,
           timezone('UTC', start_time) AS start_time,
           timezone('UTC', arrival_ts) AS arrival_ts,
           CASE WHEN duration_min IS NULL OR isnan(duration_min) THEN 0.0 ELSE duration_min END AS duration_min,
           CASE WHEN distance_km IS NULL OR isnan(distance_km) THEN 0.0 ELSE distance_km END AS distance_km,
           CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
           driver_id AS raw_driver_id
    FROM trips
    WHERE NOT (coalesce(isinf(duration_min), false) OR coalesce(isinf(distance_km), false) OR coalesce(isinf(price), false))
),
daily AS (
    SELECT driver_id, CAST(start_time AS DATE) AS day, count(*) AS trip_count, sum(duration_min) AS busy_minutes,
           sum(distance_km) AS total_distance, sum(price) AS total_revenue,
           min(start_time) AS first_start, max(start_time) AS last_start
    FROM t WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT * FROM daily
