-- Listings whose latest unit price is at least 5% below the first.
WITH p AS (SELECT listing_id, crawled_at, ingested_at, CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS DECIMAL(18,2)) END AS price FROM listing_crawls),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, price) AS a,
             row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC, ingested_at DESC, price DESC) AS b
      FROM p WHERE price > 0),
f AS (SELECT listing_id, max(price) FILTER (WHERE a = 1) AS first_price, max(price) FILTER (WHERE b = 1) AS latest_price FROM r GROUP BY listing_id)
SELECT * FROM (SELECT listing_id, first_price, latest_price, (CASE WHEN (first_price) <> 0 THEN sign(CAST((100 * (first_price - latest_price)) * 10000 AS HUGEINT)) * sign(CAST(first_price * 100 AS HUGEINT)) * ((2 * abs(CAST((100 * (first_price - latest_price)) * 10000 AS HUGEINT)) + abs(CAST(first_price * 100 AS HUGEINT))) // (2 * abs(CAST(first_price * 100 AS HUGEINT)))) / 100 END) AS drop_pct FROM f)
WHERE drop_pct >= 5
