-- Per registered device, its latest reading and the seconds from the anchor's latest reading.
SELECT g.device, l.last_ts, (epoch_us(l.last_ts) - epoch_us((SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4'))) / 1e6 AS lag_seconds
FROM device_registry g LEFT JOIN (SELECT device, max(ts) AS last_ts FROM sensor_readings GROUP BY device) l ON g.device = l.device
