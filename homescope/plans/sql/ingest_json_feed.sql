-- Listing rows of good, first-delivered feed lines.
WITH feed_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) AS rn FROM listing_feed) WHERE rn = 1
), feed_json AS (
  SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS js FROM feed_first
), feed AS (
  SELECT line_id, CAST(js->>'$.id' AS BIGINT) AS listing_id,
    CASE WHEN json_type(js, '$.city') = 'VARCHAR' THEN js->>'$.city' END AS city, CASE WHEN json_type(js, '$.huxin') = 'VARCHAR' THEN js->>'$.huxin' END AS layout, CASE WHEN json_type(js, '$.direction') = 'VARCHAR' THEN js->>'$.direction' END AS orientation,
    CASE WHEN json_type(js, '$.set_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN js->>'$.set_time' WHEN json_type(js, '$.set_time') = 'DOUBLE' THEN regexp_replace(js->>'$.set_time', '\.0$', '') END AS build_period, CASE WHEN json_type(js, '$.avg_price') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN js->>'$.avg_price' WHEN json_type(js, '$.avg_price') = 'DOUBLE' THEN regexp_replace(js->>'$.avg_price', '\.0$', '') END AS unit_price,
    CASE WHEN json_type(js, '$.price') = 'VARCHAR' THEN js->>'$.price' END AS total_price, CASE WHEN json_type(js, '$.title') = 'VARCHAR' THEN js->>'$.title' END AS title,
    timezone('UTC', try_strptime(CASE WHEN json_type(js, '$.crawl_time') = 'VARCHAR' THEN js->>'$.crawl_time' END, '%Y-%m-%d %H:%M:%S')) AS crawled_at,
    received_at
  FROM feed_json
  WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM feed
