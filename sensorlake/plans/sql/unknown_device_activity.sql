-- Unregistered device texts with counts and time range.
SELECT device, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts FROM sensor_readings
WHERE device IS NOT NULL AND device NOT IN (SELECT device FROM device_registry) GROUP BY device
