-- Present and masked values per registered device and measure in the snapshot.
WITH k AS (
WITH s AS (
SELECT r.device,
       count(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_n, avg(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mean, stddev_samp(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_sd, min(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mn, max(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END)) AS co_ninf,
       count(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_n, avg(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mean, stddev_samp(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_sd, min(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mn, max(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END)) AS humidity_ninf,
       count(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_n, avg(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mean, stddev_samp(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_sd, min(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mn, max(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END)) AS lpg_ninf,
       count(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_n, avg(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mean, stddev_samp(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_sd, min(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mn, max(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END)) AS smoke_ninf,
       count(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_n, avg(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mean, stddev_samp(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_sd, min(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mn, max(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END)) AS temp_ninf
FROM (SELECT r.*, g.label FROM sensor_readings r JOIN device_registry g ON r.device = g.device WHERE r.ts <= (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4')) r GROUP BY r.device)
SELECT r.device, CASE WHEN isnan(r.co) THEN NULL ELSE r.co END AS co_raw, CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END AS humidity_raw, CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END AS lpg_raw, CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END AS smoke_raw, CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END AS temp_raw,
       CASE WHEN s.co_n >= 2 AND s.co_ninf = 0 AND (s.co_mn = s.co_mx OR (CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) BETWEEN s.co_mean - 2 * s.co_sd AND s.co_mean + 2 * s.co_sd) THEN CASE WHEN isnan(r.co) THEN NULL ELSE r.co END END AS co,
       CASE WHEN s.humidity_n >= 2 AND s.humidity_ninf = 0 AND (s.humidity_mn = s.humidity_mx OR (CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) BETWEEN s.humidity_mean - 2 * s.humidity_sd AND s.humidity_mean + 2 * s.humidity_sd) THEN CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END END AS humidity,
       CASE WHEN s.lpg_n >= 2 AND s.lpg_ninf = 0 AND (s.lpg_mn = s.lpg_mx OR (CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) BETWEEN s.lpg_mean - 2 * s.lpg_sd AND s.lpg_mean + 2 * s.lpg_sd) THEN CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END END AS lpg,
       CASE WHEN s.smoke_n >= 2 AND s.smoke_ninf = 0 AND (s.smoke_mn = s.smoke_mx OR (CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) BETWEEN s.smoke_mean - 2 * s.smoke_sd AND s.smoke_mean + 2 * s.smoke_sd) THEN CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END END AS smoke,
       CASE WHEN s.temp_n >= 2 AND s.temp_ninf = 0 AND (s.temp_mn = s.temp_mx OR (CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) BETWEEN s.temp_mean - 2 * s.temp_sd AND s.temp_mean + 2 * s.temp_sd) THEN CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END END AS temp
FROM (SELECT r.*, g.label FROM sensor_readings r JOIN device_registry g ON r.device = g.device WHERE r.ts <= (SELECT max(ts) FROM sensor_readings WHERE device = '02:5e:a1:3c:07:d4')) r JOIN s ON r.device = s.device)
SELECT device, 'co' AS measure, count(co_raw) AS present, count(co_raw) - count(co) AS masked FROM k GROUP BY device
UNION ALL
SELECT device, 'humidity' AS measure, count(humidity_raw) AS present, count(humidity_raw) - count(humidity) AS masked FROM k GROUP BY device
UNION ALL
SELECT device, 'lpg' AS measure, count(lpg_raw) AS present, count(lpg_raw) - count(lpg) AS masked FROM k GROUP BY device
UNION ALL
SELECT device, 'smoke' AS measure, count(smoke_raw) AS present, count(smoke_raw) - count(smoke) AS masked FROM k GROUP BY device
UNION ALL
SELECT device, 'temp' AS measure, count(temp_raw) AS present, count(temp_raw) - count(temp) AS masked FROM k GROUP BY device
