-- Per-timestamp means in long form, NULL points kept.
WITH t AS (SELECT device, ts, avg(CASE WHEN isnan(co) THEN NULL ELSE co END) AS co, avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity, avg(CASE WHEN isnan(lpg) THEN NULL ELSE lpg END) AS lpg, avg(CASE WHEN isnan(smoke) THEN NULL ELSE smoke END) AS smoke, avg(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS temp FROM sensor_readings WHERE device IS NOT NULL AND ts IS NOT NULL GROUP BY device, ts)
SELECT device, ts, 'co' AS measure, co AS value FROM t
UNION ALL
SELECT device, ts, 'humidity' AS measure, humidity AS value FROM t
UNION ALL
SELECT device, ts, 'lpg' AS measure, lpg AS value FROM t
UNION ALL
SELECT device, ts, 'smoke' AS measure, smoke AS value FROM t
UNION ALL
SELECT device, ts, 'temp' AS measure, temp AS value FROM t
