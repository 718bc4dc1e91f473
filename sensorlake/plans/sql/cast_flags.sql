-- Each distinct flag text with its boolean.
SELECT text, CASE WHEN lower(regexp_replace(text, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN true WHEN lower(regexp_replace(text, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN false END AS flag FROM (
SELECT light AS text FROM raw_telemetry WHERE light IS NOT NULL
UNION
SELECT motion FROM raw_telemetry WHERE motion IS NOT NULL)
