-- The ten commonest title words among listings first seen in each UTC week.
WITH pat AS (
  SELECT '(?s)(' || string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) || '|.)' AS p
  FROM segment_words
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at, ingested_at, title NULLS FIRST) AS rn FROM listing_crawls) WHERE rn = 1
), w AS (
  SELECT CAST(date_trunc('week', CAST(crawled_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start, unnest(list_filter(regexp_extract_all(coalesce(title, ''), pat.p), lambda x: length(x) >= 2 AND NOT list_contains(['的', '是', '和', '在', '有'], x))) AS word FROM f, pat
), c AS (SELECT week_start, word, count(*) AS total FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY total DESC, word) AS rk FROM c)
SELECT week_start, CAST(rk AS INTEGER) AS rank, word, total FROM r WHERE rk <= 10
