-- Listing pages that fetched pages link to, but that were neither crawled nor fetched.
WITH links AS (
  SELECT regexp_extract(url, '^[^:/?#]+://[^/?#]+') || unnest(regexp_extract_all(html, '<a href="(/esf/[0-9]+\.html)["?#]', 1)) AS url,
    regexp_extract(url, '^[^?#]*') AS page, fetched_at
  FROM listing_pages WHERE http_status = 200 AND html <> ''
),
known AS (
  SELECT regexp_extract(url, '^[^?#]*') AS url FROM listing_crawls UNION SELECT regexp_extract(url, '^[^?#]*') FROM listing_pages
)
SELECT url, CAST(regexp_extract(url, '/esf/([0-9]+)\.html$', 1) AS BIGINT) AS listing_id, count(DISTINCT page) AS linking_pages,
  max(fetched_at) AS last_linked_at
FROM links WHERE url NOT IN (SELECT url FROM known) GROUP BY url
