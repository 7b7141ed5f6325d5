-- Bar series of complete rows per city, numbered largest first.
WITH r AS (
  SELECT city, count(*) AS total FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
  GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, city) AS INTEGER) AS position, city, total FROM r
