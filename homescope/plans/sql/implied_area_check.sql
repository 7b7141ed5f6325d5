-- Crawl rows whose prices imply a floor area below 10 or above 1000 m².
WITH n AS (
  SELECT listing_id, crawled_at, unit_price, total_price, CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS DECIMAL(18,2)) END AS u,
    CASE WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?万')
           THEN TRY_CAST(TRY_CAST(regexp_extract(t2, '^([0-9]+(\.[0-9]+)?)万$', 1) AS DECIMAL(28,12)) * 10000 AS DECIMAL(18,2))
         WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t2 AS DECIMAL(18,2)) END AS t
  FROM (SELECT *, CASE WHEN starts_with(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '约') THEN substr(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 2)
                       ELSE trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) END AS t2 FROM listing_crawls)
), a AS (SELECT *, (CASE WHEN (u) <> 0 THEN sign(CAST((t) * 10000 AS HUGEINT)) * sign(CAST(u * 100 AS HUGEINT)) * ((2 * abs(CAST((t) * 10000 AS HUGEINT)) + abs(CAST(u * 100 AS HUGEINT))) // (2 * abs(CAST(u * 100 AS HUGEINT)))) / 100 END) AS implied_area FROM n WHERE u > 0 AND t IS NOT NULL)
SELECT listing_id, crawled_at, unit_price, total_price, implied_area FROM a WHERE implied_area < 10 OR implied_area > 1000
