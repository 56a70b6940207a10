WITH a AS (SELECT max(timezone('UTC', expires_at)) - INTERVAL 86400 SECOND AS as_of FROM cache_entries),
live AS (SELECT c.metric_key, c.value, timezone('UTC', c.expires_at) AS expires_at FROM cache_entries c, a
         WHERE c.expires_at IS NULL OR a.as_of <= timezone('UTC', c.expires_at))
SELECT split_part(metric_key, ':', 1) AS entity_type, count(*) AS key_count FROM live WHERE contains(metric_key, ':') GROUP BY 1
