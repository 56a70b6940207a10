SELECT trip_id, driver_id, passenger_id, start_location_id, end_location_id, timezone('UTC', start_time) AS start_time,
       duration_min, distance_km, price, payment_type, timezone('UTC', arrival_ts) AS arrival_ts
FROM trips
WHERE timezone('UTC', start_time) >= TIMESTAMP '2024-03-10 00:00:00' AND timezone('UTC', start_time) < TIMESTAMP '2024-03-17 00:00:00'
