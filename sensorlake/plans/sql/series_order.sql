-- Position of each distinct timestamp within its labelled series.
SELECT label, ts, dense_rank() OVER (PARTITION BY label ORDER BY ts) AS position FROM (SELECT DISTINCT label, ts FROM (SELECT r.*, g.label FROM sensor_readings r JOIN device_registry g ON r.device = g.device WHERE r.ts <= (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4')))
