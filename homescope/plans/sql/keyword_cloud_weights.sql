-- The fifty keyword totals scaled linearly to a size between 12 and 60.
WITH pat AS (
  SELECT '(?s)(' || string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) || '|.)' AS p
  FROM segment_words
), c AS (
  SELECT title FROM listing_crawls
  WHERE city <> '' AND layout <> '' AND orientation <> '' AND build_period <> ''
    AND unit_price <> '' AND title <> '' AND total_price <> ''
), w AS (
  SELECT unnest(regexp_extract_all(c.title, pat.p)) AS word FROM c, pat
), kw AS (
  SELECT word, count(*) AS total FROM w
  WHERE length(word) >= 2 AND word NOT IN ('的', '是', '和', '在', '有')
  GROUP BY word ORDER BY total DESC, word LIMIT 50
), b AS (SELECT *, min(total) OVER () AS mn, max(total) OVER () AS mx FROM kw)
SELECT word, total,
       CASE WHEN mx = mn THEN 36.0
            ELSE ((2 * 100 * (12 * (mx - mn) + 48 * (total - mn)) + (mx - mn)) // (2 * (mx - mn))) / 100 END AS size
FROM b
