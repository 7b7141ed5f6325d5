-- Mean trimmed plain-decimal unit price per (orientation, city), rounded half away from zero.
WITH c AS (
  SELECT orientation, city,
         trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS t
  FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
), p AS (
  SELECT orientation, city,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
  FROM c
), g AS (
  SELECT orientation, city, CAST(sum(price) * 100 AS HUGEINT) AS s, count(price) AS n
  FROM p GROUP BY orientation, city
)
SELECT orientation, city,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 END AS avg_price
FROM g
ORDER BY orientation, city
