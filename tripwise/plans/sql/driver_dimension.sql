WITH dim AS (
    SELECT driver_id, vehicle_type FROM (
        SELECT driver_id, vehicle_type,
               row_number() OVER (PARTITION BY driver_id ORDER BY updated_at DESC, vehicle_type DESC NULLS LAST) AS rn
        FROM drivers WHERE driver_id IS NOT NULL)
    WHERE rn = 1
)
SELECT driver_id, vehicle_type FROM dim
