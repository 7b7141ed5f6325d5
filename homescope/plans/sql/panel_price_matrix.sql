-- Orientation by city price cells with 0-based axis indices and the shared colour range.
WITH c AS (
  SELECT orientation, city, trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) AS t FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
), g AS (
  SELECT orientation, city,
         CAST(sum(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) * 100 AS HUGEINT) AS s,
         count(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END) AS n
  FROM c GROUP BY orientation, city
), m AS (
  SELECT orientation, city, CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 END AS avg_price FROM g
), x AS (
  SELECT orientation, CAST(row_number() OVER (ORDER BY orientation) - 1 AS INTEGER) AS x_idx FROM (SELECT DISTINCT orientation FROM m)
), y AS (
  SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS y_idx FROM (SELECT DISTINCT city FROM m)
)
SELECT x.x_idx, y.y_idx, m.orientation, m.city, m.avg_price,
       min(m.avg_price) OVER () AS min_price, max(m.avg_price) OVER () AS max_price
FROM m JOIN x USING (orientation) JOIN y USING (city)
