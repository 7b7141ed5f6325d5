-- Kept title tokens of every crawl row, in order with repeats.
WITH pat AS (
  SELECT '(?s)(' || string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) || '|.)' AS p
  FROM segment_words
)
SELECT listing_id, crawled_at,
       list_filter(regexp_extract_all(coalesce(title, ''), pat.p),
                   lambda x: length(x) >= 2 AND NOT list_contains(['的', '是', '和', '在', '有'], x)) AS tokens
FROM listing_crawls, pat
