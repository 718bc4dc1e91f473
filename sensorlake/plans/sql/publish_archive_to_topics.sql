-- Archive data lines routed to their device's topic as UTF-8 bytes.
SELECT g.topic, encode(a.value) AS value FROM (
SELECT regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 1) AS archive, value FROM archive_lines
WHERE regexp_full_match(path, 'archive/[^/]+/[^/]+') AND regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 2) LIKE '%json'
  AND regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 2) NOT LIKE '.%'
) a JOIN device_registry g ON a.archive = g.archive
