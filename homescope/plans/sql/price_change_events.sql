-- Each crawl whose unit price differs from the listing's previous priced crawl.
WITH p AS (SELECT listing_id, crawled_at, ingested_at, CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS DECIMAL(18,2)) END AS price FROM listing_crawls), l AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, price) AS old_price FROM p WHERE price IS NOT NULL
)
SELECT listing_id, crawled_at AS changed_at, old_price, price AS new_price,
  (CASE WHEN (old_price) <> 0 THEN sign(CAST((100 * (price - old_price)) * 10000 AS HUGEINT)) * sign(CAST(old_price * 100 AS HUGEINT)) * ((2 * abs(CAST((100 * (price - old_price)) * 10000 AS HUGEINT)) + abs(CAST(old_price * 100 AS HUGEINT))) // (2 * abs(CAST(old_price * 100 AS HUGEINT)))) / 100 END) AS pct_change
FROM l WHERE old_price IS NOT NULL AND old_price <> price
