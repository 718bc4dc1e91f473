-- Each distinct measure text with its double.
SELECT text, CASE WHEN regexp_full_match(regexp_replace(text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(text, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(text, '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN 'NaN'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(text, '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN '-Infinity'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(text, '^\s+|\s+$', '', 'g')), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE END AS value FROM (
SELECT co AS text FROM raw_telemetry WHERE co IS NOT NULL
UNION
SELECT humidity AS text FROM raw_telemetry WHERE humidity IS NOT NULL
UNION
SELECT lpg AS text FROM raw_telemetry WHERE lpg IS NOT NULL
UNION
SELECT smoke AS text FROM raw_telemetry WHERE smoke IS NOT NULL
UNION
SELECT temp AS text FROM raw_telemetry WHERE temp IS NOT NULL)
