-- Raw lines occurring two or more times.
SELECT ts, device, co, humidity, light, lpg, motion, smoke, temp, count(*) AS n FROM raw_telemetry GROUP BY ALL HAVING count(*) >= 2
