-- Line series of the 35th to 45th build period in text order, numbered from 1.
WITH c AS (
  SELECT build_period, trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS t FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
), g AS (
  SELECT build_period,
         CAST(sum(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) * 100 AS HUGEINT) AS s,
         count(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) AS n
  FROM c GROUP BY build_period
), sl AS (
  SELECT build_period, CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 END AS avg_price
  FROM g ORDER BY build_period LIMIT 11 OFFSET 34
)
SELECT CAST(row_number() OVER (ORDER BY build_period) AS INTEGER) AS position, build_period, avg_price FROM sl
