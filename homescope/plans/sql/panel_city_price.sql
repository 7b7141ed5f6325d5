-- Bar series of mean unit price per city, dearest first, null last.
WITH c AS (
  SELECT city, trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS t FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
), g AS (
  SELECT city,
         CAST(sum(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) * 100 AS HUGEINT) AS s,
         count(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) AS n
  FROM c GROUP BY city
), m AS (
  SELECT city, CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 END AS avg_price FROM g
)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, city) AS INTEGER) AS position, city, avg_price FROM m
