-- Cities of the volume report whose name plus 市 matches no place.
WITH r AS (
  SELECT city, count(*) AS total FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
  GROUP BY city
)
SELECT city, total FROM r WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.place = r.city || '市')
