-- Fetch outcomes of detail pages per site and UTC day.
SELECT lower(regexp_extract(url, '://([^.]*)\.', 1)) AS site, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS fetches, count(*) FILTER (WHERE http_status = 200) AS ok, count(*) FILTER (WHERE http_status = 301) AS redirected,
  count(*) FILTER (WHERE http_status = 404) AS not_found, count(*) FILTER (WHERE http_status = 503) AS unavailable,
  count(*) FILTER (WHERE http_status NOT IN (200, 301, 404, 503) OR http_status IS NULL) AS other_status,
  count(*) FILTER (WHERE html IS NULL OR html = '') AS no_body
FROM listing_pages GROUP BY 1, 2
