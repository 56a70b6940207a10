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
dim AS (
    SELECT driver_id, vehicle_type FROM (
        SELECT driver_id, vehicle_type,
               row_number() OVER (PARTITION BY driver_id ORDER BY updated_at DESC, vehicle_type DESC NULLS LAST) AS rn
        FROM drivers WHERE driver_id IS NOT NULL)
    WHERE rn = 1
),
e AS (
    SELECT t.*, coalesce(dim.vehicle_type, 'unknown') AS vehicle_type
    FROM t LEFT JOIN dim ON t.raw_driver_id = dim.driver_id
),
f AS (
    SELECT trip_id, 'driver' AS entity_type, driver_id AS entity_id, start_time, arrival_ts, duration_min, distance_km, price FROM e
    UNION ALL SELECT trip_id, 'passenger', passenger_id, start_time, arrival_ts, duration_min, distance_km, price FROM e
    UNION ALL SELECT trip_id, 'vehicle_type', vehicle_type, start_time, arrival_ts, duration_min, distance_km, price FROM e
    UNION ALL SELECT trip_id, 'h3', h3_region, start_time, arrival_ts, duration_min, distance_km, price FROM e
)
SELECT entity_type, entity_id,
       make_timestamp(CAST(floor(epoch_us(start_time) / (300 * 1000000.0)) AS BIGINT) * 300 * 1000000) AS window_start,
       make_timestamp((CAST(floor(epoch_us(start_time) / (300 * 1000000.0)) AS BIGINT) + 1) * 300 * 1000000) AS window_end,
       count(*) AS trip_count,
       sum(duration_min) / count(*) AS avg_duration,
       sum(distance_km) AS total_distance,
       sum(price) AS total_revenue,
       min(start_time) AS start_time
FROM f
WHERE start_time IS NOT NULL
GROUP BY ALL
