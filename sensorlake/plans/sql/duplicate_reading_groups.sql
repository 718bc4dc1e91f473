-- (device, ts) pairs held by two or more stored rows.
SELECT device, ts, sum(n) AS n_rows, count(*) AS n_distinct FROM (
  SELECT ts, device, co, humidity, light, lpg, motion, smoke, temp, count(*) AS n FROM sensor_readings
  WHERE device IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
GROUP BY device, ts HAVING sum(n) >= 2
