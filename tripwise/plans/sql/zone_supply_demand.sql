WITH once AS (
  SELECT DISTINCT trip_id, driver_id, start_location_id, end_location_id, start_time, duration_min FROM trips WHERE start_time IS NOT NULL
), t AS (
  SELECT *, epoch_us(start_time) AS s, epoch_us(start_time) + round(duration_min * 60000000)::BIGINT AS e
  FROM once WHERE driver_id IS NOT NULL AND isfinite(duration_min) AND round(duration_min * 60000000) > 0
), followed AS (
  SELECT driver_id, max(e) OVER (w ROWS UNBOUNDED PRECEDING) AS free_at, lead(s) OVER w AS next_s
  FROM t WINDOW w AS (PARTITION BY driver_id ORDER BY s, trip_id)
), waits AS (
  SELECT f.driver_id, free_at, least(coalesce(next_s, free_at + 3600000000), free_at + 3600000000) AS until,
         arg_max(coalesce(end_location_id::VARCHAR, 'unknown'), trip_id) AS zone
  FROM followed f JOIN t ON t.driver_id = f.driver_id AND t.e = f.free_at
  WHERE next_s IS NULL OR next_s > free_at
  GROUP BY ALL
), counted AS (
  SELECT coalesce(start_location_id::VARCHAR, 'unknown') AS zone, epoch_us(start_time) // 300000000 AS w, 1 AS pickup, 0 AS waiting
  FROM once
  UNION ALL
  SELECT zone, unnest(range((free_at + 299999999) // 300000000, (until + 299999999) // 300000000)), 0, 1 FROM waits
)
SELECT zone, make_timestamp(w * 300000000) AS window_start, sum(pickup)::BIGINT AS pickups, sum(waiting)::BIGINT AS waiting_drivers
FROM counted GROUP BY ALL
