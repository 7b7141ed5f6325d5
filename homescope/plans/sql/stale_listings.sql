-- Listings not crawled in the thirty days before the newest crawl.
WITH l AS (SELECT listing_id, max(crawled_at) AS last_seen FROM listing_crawls GROUP BY listing_id),
a AS (SELECT max(crawled_at) AS as_of FROM listing_crawls)
SELECT listing_id, last_seen, CAST((epoch_us(as_of) - epoch_us(last_seen)) // 86400000000 AS INTEGER) AS days_since
FROM l, a WHERE epoch_us(as_of) - epoch_us(last_seen) > 30 * 86400000000
