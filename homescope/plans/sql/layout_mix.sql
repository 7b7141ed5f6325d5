-- Five commonest layouts of complete rows, then the remainder row 其他户型.
WITH c AS (
  SELECT layout, count(*) AS total
  FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
  GROUP BY layout
), r AS (
  SELECT layout, total, row_number() OVER (ORDER BY total DESC, layout) AS rn FROM c
)
SELECT layout, total, CAST(rn AS INTEGER) AS position, false AS is_other FROM r WHERE rn <= 5
UNION ALL
SELECT '其他户型',
       CAST(coalesce((SELECT sum(total) FROM r WHERE rn > 5), 0) AS BIGINT),
       CAST(least(5, (SELECT count(*) FROM c)) + 1 AS INTEGER),
       true
