-- Crawl rows with all seven listing fields present: not null and not the empty string.
SELECT *
FROM listing_crawls
WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
  AND unit_price <> '' AND title <> '' AND total_price <> ''
