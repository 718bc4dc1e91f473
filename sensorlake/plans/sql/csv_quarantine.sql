-- Raw lines with at least one unparseable field, with the failing columns.
SELECT * FROM (SELECT ts, device, co, humidity, light, lpg, motion, smoke, temp, list_filter([CASE WHEN ts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) >= -62135596800 AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) * 1000000) AS BIGINT)) END) IS NULL THEN 'ts' END, CASE WHEN co IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(co, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(co, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL THEN 'co' END, CASE WHEN humidity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL THEN 'humidity' END, CASE WHEN light IS NOT NULL AND (CASE WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END) IS NULL THEN 'light' END, CASE WHEN lpg IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(lpg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lpg, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL THEN 'lpg' END, CASE WHEN motion IS NOT NULL AND (CASE WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END) IS NULL THEN 'motion' END, CASE WHEN smoke IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(smoke, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(smoke, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL THEN 'smoke' END, CASE WHEN temp IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temp, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END) IS NULL THEN 'temp' END], lambda x: x IS NOT NULL) AS bad_columns FROM raw_telemetry) WHERE len(bad_columns) > 0
