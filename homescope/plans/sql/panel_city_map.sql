-- Map points: city plus the suffix 市 matched exactly to a place; height is the count over five.
WITH r AS (
  SELECT city, count(*) AS total FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
  GROUP BY city
)
SELECT p.place, p.lon, p.lat, r.total / 5.0 AS height
FROM r JOIN places p ON p.place = r.city || '市'
