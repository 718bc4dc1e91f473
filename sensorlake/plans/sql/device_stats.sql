-- Mean and sample deviation per device text and measure.
WITH s AS (
SELECT r.device,
       count(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_n, avg(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mean, stddev_samp(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_sd, min(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mn, max(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END)) AS co_ninf,
       count(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_n, avg(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mean, stddev_samp(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_sd, min(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mn, max(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END)) AS humidity_ninf,
       count(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_n, avg(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mean, stddev_samp(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_sd, min(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mn, max(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END)) AS lpg_ninf,
       count(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_n, avg(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mean, stddev_samp(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_sd, min(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mn, max(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END)) AS smoke_ninf,
       count(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_n, avg(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mean, stddev_samp(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_sd, min(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mn, max(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END)) AS temp_ninf
FROM (SELECT * FROM sensor_readings) r GROUP BY r.device)
SELECT device, 'co' AS measure, co_n AS n, CASE WHEN co_mn = co_mx THEN co_mn ELSE co_mean END AS mean, CASE WHEN co_n < 2 OR co_ninf > 0 THEN NULL WHEN co_mn = co_mx THEN 0.0 ELSE co_sd END AS std FROM s
UNION ALL
SELECT device, 'humidity' AS measure, humidity_n AS n, CASE WHEN humidity_mn = humidity_mx THEN humidity_mn ELSE humidity_mean END AS mean, CASE WHEN humidity_n < 2 OR humidity_ninf > 0 THEN NULL WHEN humidity_mn = humidity_mx THEN 0.0 ELSE humidity_sd END AS std FROM s
UNION ALL
SELECT device, 'lpg' AS measure, lpg_n AS n, CASE WHEN lpg_mn = lpg_mx THEN lpg_mn ELSE lpg_mean END AS mean, CASE WHEN lpg_n < 2 OR lpg_ninf > 0 THEN NULL WHEN lpg_mn = lpg_mx THEN 0.0 ELSE lpg_sd END AS std FROM s
UNION ALL
SELECT device, 'smoke' AS measure, smoke_n AS n, CASE WHEN smoke_mn = smoke_mx THEN smoke_mn ELSE smoke_mean END AS mean, CASE WHEN smoke_n < 2 OR smoke_ninf > 0 THEN NULL WHEN smoke_mn = smoke_mx THEN 0.0 ELSE smoke_sd END AS std FROM s
UNION ALL
SELECT device, 'temp' AS measure, temp_n AS n, CASE WHEN temp_mn = temp_mx THEN temp_mn ELSE temp_mean END AS mean, CASE WHEN temp_n < 2 OR temp_ninf > 0 THEN NULL WHEN temp_mn = temp_mx THEN 0.0 ELSE temp_sd END AS std FROM s
