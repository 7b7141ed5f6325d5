-- Each layout mix row's share of the grand total, with the caption.
WITH c AS (
  SELECT layout, count(*) AS total FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
  GROUP BY layout
), r AS (
  SELECT layout, total, row_number() OVER (ORDER BY total DESC, layout) AS rn FROM c
), mix AS (
  SELECT layout, total, CAST(rn AS INTEGER) AS position FROM r WHERE rn <= 5
  UNION ALL
  SELECT '其他户型', CAST(coalesce((SELECT sum(total) FROM r WHERE rn > 5), 0) AS BIGINT),
         CAST(least(5, (SELECT count(*) FROM c)) + 1 AS INTEGER)
), t AS (SELECT *, CAST(sum(total) OVER () AS BIGINT) AS grand_total FROM mix)
SELECT position, layout, total,
       CASE WHEN grand_total > 0 THEN ((2 * 10000 * total + grand_total) // (2 * grand_total)) / 100 END AS pct,
       grand_total,
       '总计 ' || CAST(grand_total AS VARCHAR) || ' 套房源' AS caption
FROM t
