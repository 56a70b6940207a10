SELECT DISTINCT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value FROM trip_messages
