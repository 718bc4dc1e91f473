-- Each distinct epoch-seconds text with its timestamp.
SELECT ts_text, CASE WHEN regexp_full_match(regexp_replace(ts_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) >= -62135596800 AND TRY_CAST(regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) < 253402300800 THEN make_timestamp(CAST(trunc(TRY_CAST(regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) * 1000000) AS BIGINT)) END AS ts FROM (SELECT DISTINCT ts AS ts_text FROM raw_telemetry WHERE ts IS NOT NULL)
