-- Every raw CSV line typed into a reading.
SELECT CASE WHEN regexp_full_match(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) >= -62135596800 AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) * 1000000) AS BIGINT)) END AS ts,
       device,
       CASE WHEN regexp_full_match(regexp_replace(co, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(co, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(co, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS co,
       CASE WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS humidity,
       CASE WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(light, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END AS light,
       CASE WHEN regexp_full_match(regexp_replace(lpg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lpg, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(lpg, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS lpg,
       CASE WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(motion, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END AS motion,
       CASE WHEN regexp_full_match(regexp_replace(smoke, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(smoke, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(smoke, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS smoke,
       CASE WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temp, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS temp
FROM raw_telemetry
