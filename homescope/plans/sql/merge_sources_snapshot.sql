-- One current record per listing from crawls and feed, newest crawl first.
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
), nc AS (
    SELECT listing_id, site, crawled_at, ingested_at, 
      CASE WHEN unit_price IS NULL OR trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '' THEN 'missing'
           WHEN trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '面议' THEN 'negotiable'
           WHEN trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '暂无' THEN 'unavailable'
           WHEN regexp_full_match(u2, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(u2 AS DECIMAL(18,2)) > 0 THEN 'ok'
           ELSE 'invalid' END AS price_status,
      nullif(CASE WHEN ends_with(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), '市')
                  THEN left(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), length(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '')) - 1)
                  ELSE nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END, '') AS city,
      CASE WHEN regexp_matches(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '^[1-7]室')
           THEN ['一','二','三','四','五','六','七'][CAST(left(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 1) AS INTEGER)] || '居'
           ELSE nullif(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS layout,
      CASE WHEN o2 IN ('', '暂无') THEN NULL ELSE o2 END AS orientation,
      TRY_CAST(nullif(regexp_extract(build_period, '([0-9]{4})', 1), '') AS INTEGER) AS build_year,
      CASE WHEN regexp_full_match(u2, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(u2 AS DECIMAL(18,2)) > 0
           THEN TRY_CAST(u2 AS DECIMAL(18,2)) END AS unit_price,
      CASE WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?万')
             THEN TRY_CAST(TRY_CAST(regexp_extract(t2, '^([0-9]+(\.[0-9]+)?)万$', 1) AS DECIMAL(28,12)) * 10000 AS DECIMAL(18,2))
           WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t2 AS DECIMAL(18,2)) END AS total_price,
      nullif(trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') AS title
    FROM (
      SELECT *,
        CASE WHEN starts_with(nullif(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), '朝') THEN substr(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 2)
             ELSE nullif(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS o2,
        regexp_replace(regexp_replace(translate(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '０１２３４５６７８９．', '0123456789.'), '元/㎡$', ''), ',', '', 'g') AS u2,
        CASE WHEN starts_with(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '约') THEN substr(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 2)
             ELSE trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) END AS t2
      FROM listing_crawls
    )),
nf AS (
    SELECT listing_id, site, crawled_at, ingested_at, line_id, 
      CASE WHEN unit_price IS NULL OR trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '' THEN 'missing'
           WHEN trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '面议' THEN 'negotiable'
           WHEN trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) = '暂无' THEN 'unavailable'
           WHEN regexp_full_match(u2, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(u2 AS DECIMAL(18,2)) > 0 THEN 'ok'
           ELSE 'invalid' END AS price_status,
      nullif(CASE WHEN ends_with(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), '市')
                  THEN left(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), length(nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '')) - 1)
                  ELSE nullif(trim(city, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END, '') AS city,
      CASE WHEN regexp_matches(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '^[1-7]室')
           THEN ['一','二','三','四','五','六','七'][CAST(left(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 1) AS INTEGER)] || '居'
           ELSE nullif(trim(layout, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS layout,
      CASE WHEN o2 IN ('', '暂无') THEN NULL ELSE o2 END AS orientation,
      TRY_CAST(nullif(regexp_extract(build_period, '([0-9]{4})', 1), '') AS INTEGER) AS build_year,
      CASE WHEN regexp_full_match(u2, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(u2 AS DECIMAL(18,2)) > 0
           THEN TRY_CAST(u2 AS DECIMAL(18,2)) END AS unit_price,
      CASE WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?万')
             THEN TRY_CAST(TRY_CAST(regexp_extract(t2, '^([0-9]+(\.[0-9]+)?)万$', 1) AS DECIMAL(28,12)) * 10000 AS DECIMAL(18,2))
           WHEN regexp_full_match(t2, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t2 AS DECIMAL(18,2)) END AS total_price,
      nullif(trim(title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') AS title
    FROM (
      SELECT *,
        CASE WHEN starts_with(nullif(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), ''), '朝') THEN substr(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 2)
             ELSE nullif(trim(orientation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS o2,
        regexp_replace(regexp_replace(translate(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '０１２３４５６７８９．', '0123456789.'), '元/㎡$', ''), ',', '', 'g') AS u2,
        CASE WHEN starts_with(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '约') THEN substr(trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), 2)
             ELSE trim(total_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)) END AS t2
      FROM (SELECT *, CAST(NULL AS VARCHAR) AS site, received_at AS ingested_at FROM feed WHERE crawled_at IS NOT NULL)
    )),
c AS (
  SELECT listing_id, 'crawl' AS source, crawled_at, 0 AS src, epoch_us(ingested_at) AS tb, city, layout, orientation, build_year, unit_price, total_price, title FROM nc
  UNION ALL
  SELECT listing_id, 'feed', crawled_at, 1, line_id, city, layout, orientation, build_year, unit_price, total_price, title FROM nf
)
SELECT listing_id, source, crawled_at, city, layout, orientation, build_year, unit_price, total_price, title FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC, src, tb DESC, city NULLS FIRST, layout NULLS FIRST,
    orientation NULLS FIRST, build_year NULLS FIRST, unit_price NULLS FIRST, total_price NULLS FIRST, title NULLS FIRST) AS rn FROM c)
WHERE rn = 1
