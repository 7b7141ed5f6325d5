-- Complete rows per city, most first.
SELECT city, count(*) AS total
FROM listing_crawls
WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
  AND unit_price <> '' AND title <> '' AND total_price <> ''
GROUP BY city
ORDER BY total DESC, city
