-- The commonest runs of Chinese characters in titles not covered by any dictionary word.
WITH pat AS (
  SELECT '(?s)(' || string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) || ')' AS p FROM segment_words
), b AS (
  SELECT listing_id, regexp_replace(title, pat.p, chr(1), 'g') AS t FROM listing_crawls, pat WHERE title IS NOT NULL
), r AS (SELECT listing_id, unnest(regexp_split_to_array(t, '[^\p{Han}]+')) AS run FROM b)
SELECT run, count(*) AS occurrences, count(DISTINCT listing_id) AS listings FROM r
WHERE length(run) >= 2 GROUP BY run ORDER BY occurrences DESC, run LIMIT 100
