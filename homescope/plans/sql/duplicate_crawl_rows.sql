-- Groups of crawl rows equal in every column, with their copies.
SELECT listing_id, crawled_at, ingested_at, count(*) AS copies FROM listing_crawls
GROUP BY listing_id, site, url, crawled_at, ingested_at, city, layout, orientation, build_period, unit_price, total_price, title HAVING count(*) >= 2
