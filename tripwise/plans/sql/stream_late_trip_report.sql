WITH t AS (
  SELECT epoch_us(start_time) AS s, arrival_ts, time_bucket(INTERVAL 5 MINUTES, start_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w
  FROM (SELECT start_time::TIMESTAMPTZ AS start_time, arrival_ts FROM trips) WHERE start_time IS NOT NULL
), closings AS (
  SELECT w, min(t.arrival_ts) AS closes_at
  FROM (SELECT DISTINCT w FROM t) windows LEFT JOIN (SELECT s, arrival_ts FROM t) t ON t.s >= epoch_us(w) + 900000000
  GROUP BY w
)
SELECT w AS window_start, w + INTERVAL 5 MINUTES AS window_end, count(*) AS trips,
       count(*) FILTER (arrival_ts > closes_at) AS dropped_trips
FROM t JOIN closings USING (w) GROUP BY ALL
