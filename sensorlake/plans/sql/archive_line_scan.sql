-- Lines of the archive's json data files with their device folder.
SELECT regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 1) AS archive, value FROM archive_lines
WHERE regexp_full_match(path, 'archive/[^/]+/[^/]+') AND regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 2) LIKE '%json'
  AND regexp_extract(path, '^archive/([^/]+)/([^/]+)$', 2) NOT LIKE '.%'
