-- Null, empty, blank, padded, distinct and unparsed counts per raw field.
SELECT 'city' AS field, count(*) AS rows_total, count(*) FILTER (WHERE city IS NULL) AS nulls,
  count(*) FILTER (WHERE city = '') AS empties, count(*) FILTER (WHERE city <> '' AND trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> city) AS padded, count(DISTINCT city) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'layout' AS field, count(*) AS rows_total, count(*) FILTER (WHERE layout IS NULL) AS nulls,
  count(*) FILTER (WHERE layout = '') AS empties, count(*) FILTER (WHERE layout <> '' AND trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> layout) AS padded, count(DISTINCT layout) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'orientation' AS field, count(*) AS rows_total, count(*) FILTER (WHERE orientation IS NULL) AS nulls,
  count(*) FILTER (WHERE orientation = '') AS empties, count(*) FILTER (WHERE orientation <> '' AND trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> orientation) AS padded, count(DISTINCT orientation) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'build_period' AS field, count(*) AS rows_total, count(*) FILTER (WHERE build_period IS NULL) AS nulls,
  count(*) FILTER (WHERE build_period = '') AS empties, count(*) FILTER (WHERE build_period <> '' AND trim(build_period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(build_period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(build_period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> build_period) AS padded, count(DISTINCT build_period) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'unit_price' AS field, count(*) AS rows_total, count(*) FILTER (WHERE unit_price IS NULL) AS nulls,
  count(*) FILTER (WHERE unit_price = '') AS empties, count(*) FILTER (WHERE unit_price <> '' AND trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> unit_price) AS padded, count(DISTINCT unit_price) AS distinct_values,
  count(*) FILTER (WHERE trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND NOT regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '[+-]?[0-9]+(\.[0-9]+)?')) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'total_price' AS field, count(*) AS rows_total, count(*) FILTER (WHERE total_price IS NULL) AS nulls,
  count(*) FILTER (WHERE total_price = '') AS empties, count(*) FILTER (WHERE total_price <> '' AND trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> total_price) AS padded, count(DISTINCT total_price) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
UNION ALL
SELECT 'title' AS field, count(*) AS rows_total, count(*) FILTER (WHERE title IS NULL) AS nulls,
  count(*) FILTER (WHERE title = '') AS empties, count(*) FILTER (WHERE title <> '' AND trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '') AS blanks,
  count(*) FILTER (WHERE trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> '' AND trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) <> title) AS padded, count(DISTINCT title) AS distinct_values,
  CAST(NULL AS BIGINT) AS unparsed FROM listing_crawls
