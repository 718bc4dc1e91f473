-- Per device, readings after the anchor cutoff.
SELECT device, count(*) AS n_hidden, min(ts) AS first_hidden, max(ts) AS last_hidden FROM sensor_readings
WHERE ts IS NOT NULL AND ((SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4') IS NULL OR ts > (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4')) GROUP BY device
