-- Per typed column, present texts and parse failures.
SELECT 'ts' AS "column", count(ts) AS present, count(*) FILTER (WHERE ts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) >= -62135596800 AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) * 1000000) AS BIGINT)) END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'co' AS "column", count(co) AS present, count(*) FILTER (WHERE co IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(co, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(co, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'humidity' AS "column", count(humidity) AS present, count(*) FILTER (WHERE humidity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'lpg' AS "column", count(lpg) AS present, count(*) FILTER (WHERE lpg IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(lpg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lpg, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'smoke' AS "column", count(smoke) AS present, count(*) FILTER (WHERE smoke IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(smoke, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(smoke, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'temp' AS "column", count(temp) AS present, count(*) FILTER (WHERE temp IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temp, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'light' AS "column", count(light) AS present, count(*) FILTER (WHERE light IS NOT NULL AND (CASE WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END) IS NULL) AS failed FROM raw_telemetry
UNION ALL
SELECT 'motion' AS "column", count(motion) AS present, count(*) FILTER (WHERE motion IS NOT NULL AND (CASE WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END) IS NULL) AS failed FROM raw_telemetry
