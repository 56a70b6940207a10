WITH t AS (
  SELECT DISTINCT trip_id, driver_id, start_time::DATE AS day, duration_min, epoch_us(start_time) AS s,
         epoch_us(start_time) + round(duration_min * 60000000)::BIGINT AS e
  FROM trips
  WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND isfinite(duration_min) AND round(duration_min * 60000000) > 0
), gaps AS (
  SELECT *, max(e) OVER (PARTITION BY driver_id, day ORDER BY s, e, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM t
), busy AS (
  SELECT driver_id, day, count(*) AS trips, sum(duration_min) AS trip_minutes,
         sum(greatest(0, e - greatest(s, coalesce(covered, s)))) AS busy, max(e) - min(s) AS span
  FROM gaps GROUP BY ALL
), peaks AS (
  SELECT driver_id, day, max(n) AS peak_trips
  FROM (SELECT a.driver_id, a.day, a.trip_id, count(*) AS n
        FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.day = b.day AND b.s <= a.s AND b.e > a.s GROUP BY ALL)
  GROUP BY ALL
)
SELECT driver_id, day, trips, trip_minutes, busy / 60000000 AS busy_minutes, (span - busy) / 60000000 AS idle_minutes, peak_trips
FROM busy JOIN peaks USING (driver_id, day)
