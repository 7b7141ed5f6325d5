-- First and last crawl, crawl count, distinct prices and sites per listing.
SELECT listing_id, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen, count(*) AS crawls,
  count(DISTINCT CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS DECIMAL(18,2)) END) AS distinct_prices, count(DISTINCT site) AS sites
FROM listing_crawls GROUP BY listing_id
