-- Fields where the feed or a detail page disagrees with the newest crawl.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC, ingested_at DESC,
      url ASC NULLS FIRST, site ASC NULLS FIRST, city ASC NULLS FIRST, layout ASC NULLS FIRST,
      orientation ASC NULLS FIRST, build_period ASC NULLS FIRST, unit_price ASC NULLS FIRST,
      total_price ASC NULLS FIRST, title ASC NULLS FIRST) AS rn
    FROM listing_crawls)
  WHERE rn = 1
),
cur AS (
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
      FROM latest
    )
), feed_first AS (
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
), pg AS (
  SELECT page_id, listing_id, fetched_at,
    nullif(trim(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_extract(html, '(?s)<h1(?:\s[^>]*)?>(.*?)</h1>', 1), '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') AS title,
    CASE WHEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:所在城市|城市：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') NOT IN ('所在城市', '城市：', '房屋户型', '户型：', '房屋朝向', '朝向：', '建成年代', '年代：') THEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:所在城市|城市：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS city,
    CASE WHEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:房屋户型|户型：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') NOT IN ('所在城市', '城市：', '房屋户型', '户型：', '房屋朝向', '朝向：', '建成年代', '年代：') THEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:房屋户型|户型：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS layout,
    CASE WHEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:房屋朝向|朝向：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') NOT IN ('所在城市', '城市：', '房屋户型', '户型：', '房屋朝向', '朝向：', '建成年代', '年代：') THEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:房屋朝向|朝向：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END AS orientation,
    TRY_CAST(nullif(regexp_extract(CASE WHEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:建成年代|年代：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') NOT IN ('所在城市', '城市：', '房屋户型', '户型：', '房屋朝向', '朝向：', '建成年代', '年代：') THEN nullif(trim(replace(replace(replace(replace(replace(replace(replace(regexp_extract(html, '(?:建成年代|年代：)(?:[\s\x{3000}]*<[^>]*>)*[\s\x{3000}]*([^<\s\x{3000}][^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(12288)), '') END, '([0-9]{4})', 1), '') AS INTEGER) AS build_year,
    CAST(TRY_CAST(nullif(regexp_extract(regexp_extract(html, 'class="(?:unit|unit-price)"[^>]*>([^<]*)', 1), '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DECIMAL(28,12)) AS DECIMAL(18,2)) AS unit_price,
    CAST(TRY_CAST(nullif(regexp_extract(regexp_extract(html, 'class="(?:total|total-price)"[^>]*>([^<]*)', 1), '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DECIMAL(28,12)) * 10000 AS DECIMAL(18,2)) AS total_price
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
),
fj AS (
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
      FROM (SELECT *, CAST(NULL AS VARCHAR) AS site, received_at AS ingested_at FROM feed WHERE listing_id IS NOT NULL)
    )),
feed_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC NULLS LAST, line_id DESC) AS rn FROM fj) WHERE rn = 1),
page_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, page_id DESC) AS rn FROM pg WHERE listing_id IS NOT NULL) WHERE rn = 1)
SELECT b.listing_id, 'feed' AS source, 'city' AS field, CAST(b.city AS VARCHAR) AS crawl_value, CAST(o.city AS VARCHAR) AS other_value FROM cur b JOIN feed_last o USING (listing_id) WHERE b.city IS NOT NULL AND o.city IS NOT NULL AND b.city <> o.city
UNION ALL
SELECT b.listing_id, 'feed' AS source, 'layout' AS field, CAST(b.layout AS VARCHAR) AS crawl_value, CAST(o.layout AS VARCHAR) AS other_value FROM cur b JOIN feed_last o USING (listing_id) WHERE b.layout IS NOT NULL AND o.layout IS NOT NULL AND b.layout <> o.layout
UNION ALL
SELECT b.listing_id, 'feed' AS source, 'orientation' AS field, CAST(b.orientation AS VARCHAR) AS crawl_value, CAST(o.orientation AS VARCHAR) AS other_value FROM cur b JOIN feed_last o USING (listing_id) WHERE b.orientation IS NOT NULL AND o.orientation IS NOT NULL AND b.orientation <> o.orientation
UNION ALL
SELECT b.listing_id, 'feed' AS source, 'build_year' AS field, CAST(b.build_year AS VARCHAR) AS crawl_value, CAST(o.build_year AS VARCHAR) AS other_value FROM cur b JOIN feed_last o USING (listing_id) WHERE b.build_year IS NOT NULL AND o.build_year IS NOT NULL AND b.build_year <> o.build_year
UNION ALL
SELECT b.listing_id, 'feed' AS source, 'unit_price' AS field, regexp_replace(regexp_replace(CAST(b.unit_price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS crawl_value, regexp_replace(regexp_replace(CAST(o.unit_price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS other_value FROM cur b JOIN feed_last o USING (listing_id) WHERE b.unit_price IS NOT NULL AND o.unit_price IS NOT NULL AND b.unit_price <> o.unit_price
UNION ALL
SELECT b.listing_id, 'page' AS source, 'city' AS field, CAST(b.city AS VARCHAR) AS crawl_value, CAST(o.city AS VARCHAR) AS other_value FROM cur b JOIN page_last o USING (listing_id) WHERE b.city IS NOT NULL AND o.city IS NOT NULL AND b.city <> o.city
UNION ALL
SELECT b.listing_id, 'page' AS source, 'layout' AS field, CAST(b.layout AS VARCHAR) AS crawl_value, CAST(o.layout AS VARCHAR) AS other_value FROM cur b JOIN page_last o USING (listing_id) WHERE b.layout IS NOT NULL AND o.layout IS NOT NULL AND b.layout <> o.layout
UNION ALL
SELECT b.listing_id, 'page' AS source, 'orientation' AS field, CAST(b.orientation AS VARCHAR) AS crawl_value, CAST(o.orientation AS VARCHAR) AS other_value FROM cur b JOIN page_last o USING (listing_id) WHERE b.orientation IS NOT NULL AND o.orientation IS NOT NULL AND b.orientation <> o.orientation
UNION ALL
SELECT b.listing_id, 'page' AS source, 'build_year' AS field, CAST(b.build_year AS VARCHAR) AS crawl_value, CAST(o.build_year AS VARCHAR) AS other_value FROM cur b JOIN page_last o USING (listing_id) WHERE b.build_year IS NOT NULL AND o.build_year IS NOT NULL AND b.build_year <> o.build_year
UNION ALL
SELECT b.listing_id, 'page' AS source, 'unit_price' AS field, regexp_replace(regexp_replace(CAST(b.unit_price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS crawl_value, regexp_replace(regexp_replace(CAST(o.unit_price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS other_value FROM cur b JOIN page_last o USING (listing_id) WHERE b.unit_price IS NOT NULL AND o.unit_price IS NOT NULL AND b.unit_price <> o.unit_price
