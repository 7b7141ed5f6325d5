-- Validity intervals of each listing's unit price.
WITH p AS (SELECT listing_id, crawled_at, ingested_at, CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS DECIMAL(18,2)) END AS price FROM listing_crawls), l AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, price) AS prev FROM p WHERE price IS NOT NULL
), s AS (SELECT * FROM l WHERE prev IS NULL OR prev <> price)
SELECT listing_id, price AS unit_price, crawled_at AS valid_from,
  lead(crawled_at) OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, price) AS valid_to,
  lead(crawled_at) OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, price) IS NULL AS is_current
FROM s
