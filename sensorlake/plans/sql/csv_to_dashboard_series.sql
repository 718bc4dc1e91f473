-- Typed CSV readings through the wire format, then the dashboard series.
WITH w AS (
SELECT date_trunc('millisecond', ts) AS ts, device, co, humidity, light, lpg, motion, smoke, temp FROM (
SELECT CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) >= -62135596800 AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) * 1000000) AS BIGINT)) END AS ts,
       device,
       CASE WHEN regexp_full_match(regexp_replace(co, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(co, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS co,
       CASE WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS humidity,
       CASE WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END AS light,
       CASE WHEN regexp_full_match(regexp_replace(lpg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lpg, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS lpg,
       CASE WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END AS motion,
       CASE WHEN regexp_full_match(regexp_replace(smoke, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(smoke, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS smoke,
       CASE WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temp, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS temp
FROM raw_telemetry)),
k AS (SELECT w.*, g.label FROM w JOIN device_registry g ON w.device = g.device WHERE w.ts <= (SELECT max(ts) FROM w WHERE device = '02:5e:a1:3c:07:d4')),
s AS (SELECT r.device,
       count(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_n, avg(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mean, stddev_samp(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_sd, min(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mn, max(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) AS co_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.co) THEN NULL ELSE r.co END)) AS co_ninf,
       count(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_n, avg(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mean, stddev_samp(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_sd, min(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mn, max(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) AS humidity_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END)) AS humidity_ninf,
       count(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_n, avg(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mean, stddev_samp(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_sd, min(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mn, max(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) AS lpg_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END)) AS lpg_ninf,
       count(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_n, avg(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mean, stddev_samp(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_sd, min(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mn, max(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) AS smoke_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END)) AS smoke_ninf,
       count(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_n, avg(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mean, stddev_samp(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_sd, min(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mn, max(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) AS temp_mx, count(*) FILTER (WHERE isinf(CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END)) AS temp_ninf
FROM k r GROUP BY r.device),
m AS (SELECT r.label, r.device, r.ts,
       CASE WHEN s.co_n >= 2 AND s.co_ninf = 0 AND (s.co_mn = s.co_mx OR (CASE WHEN isnan(r.co) THEN NULL ELSE r.co END) BETWEEN s.co_mean - 2 * s.co_sd AND s.co_mean + 2 * s.co_sd) THEN CASE WHEN isnan(r.co) THEN NULL ELSE r.co END END AS co,
       CASE WHEN s.humidity_n >= 2 AND s.humidity_ninf = 0 AND (s.humidity_mn = s.humidity_mx OR (CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END) BETWEEN s.humidity_mean - 2 * s.humidity_sd AND s.humidity_mean + 2 * s.humidity_sd) THEN CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END END AS humidity,
       CASE WHEN s.lpg_n >= 2 AND s.lpg_ninf = 0 AND (s.lpg_mn = s.lpg_mx OR (CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END) BETWEEN s.lpg_mean - 2 * s.lpg_sd AND s.lpg_mean + 2 * s.lpg_sd) THEN CASE WHEN isnan(r.lpg) THEN NULL ELSE r.lpg END END AS lpg,
       CASE WHEN s.smoke_n >= 2 AND s.smoke_ninf = 0 AND (s.smoke_mn = s.smoke_mx OR (CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END) BETWEEN s.smoke_mean - 2 * s.smoke_sd AND s.smoke_mean + 2 * s.smoke_sd) THEN CASE WHEN isnan(r.smoke) THEN NULL ELSE r.smoke END END AS smoke,
       CASE WHEN s.temp_n >= 2 AND s.temp_ninf = 0 AND (s.temp_mn = s.temp_mx OR (CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END) BETWEEN s.temp_mean - 2 * s.temp_sd AND s.temp_mean + 2 * s.temp_sd) THEN CASE WHEN isnan(r.temp) THEN NULL ELSE r.temp END END AS temp
FROM k r JOIN s ON r.device = s.device),
t AS (SELECT label, device, ts, avg(co) AS co, avg(humidity) AS humidity, avg(lpg) AS lpg, avg(smoke) AS smoke, avg(temp) AS temp FROM m GROUP BY label, device, ts)
SELECT label, ts, 'co' AS measure, co AS value FROM t
UNION ALL
SELECT label, ts, 'humidity' AS measure, humidity AS value FROM t
UNION ALL
SELECT label, ts, 'lpg' AS measure, lpg AS value FROM t
UNION ALL
SELECT label, ts, 'smoke' AS measure, smoke AS value FROM t
UNION ALL
SELECT label, ts, 'temp' AS measure, temp AS value FROM t
