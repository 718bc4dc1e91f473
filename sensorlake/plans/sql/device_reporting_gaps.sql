-- Per registered device, the longest gap between consecutive distinct event times (earliest on ties).
WITH t AS (
  SELECT DISTINCT r.device, r.ts FROM sensor_readings r
  WHERE r.ts IS NOT NULL AND r.device IN (SELECT device FROM device_registry)),
g AS (
  SELECT device, ts, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start FROM t),
s AS (
  SELECT device, ts, gap_start, (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap FROM g),
best AS (
  SELECT device, arg_max(gap_start, (gap, -epoch_us(gap_start))) AS gap_start,
         max(gap) AS max_gap_seconds FROM s WHERE gap IS NOT NULL GROUP BY device)
SELECT c.device, c.n_times, b.max_gap_seconds, b.gap_start,
       b.gap_start + to_microseconds(CAST(round(b.max_gap_seconds * 1e6) AS BIGINT)) AS gap_end
FROM (SELECT device, count(*) AS n_times FROM t GROUP BY device) c LEFT JOIN best b USING (device)
