-- Listings on the market per city and day, spelt out with one row for each listing and day.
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
),
every AS (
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
    )
),
spans AS (
  SELECT listing_id, CAST(min(crawled_at) AS DATE) AS d0, CAST(max(crawled_at) AS DATE) AS d1 FROM listing_crawls GROUP BY listing_id
),
days AS (
  SELECT cur.city, spans.listing_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans JOIN cur USING (listing_id) WHERE cur.city IS NOT NULL
),
prices AS (
  SELECT * FROM (
    SELECT listing_id, CAST(crawled_at AS DATE) AS day, unit_price,
      row_number() OVER (PARTITION BY listing_id, CAST(crawled_at AS DATE) ORDER BY crawled_at DESC, ingested_at DESC, unit_price) AS rn
    FROM every WHERE unit_price IS NOT NULL)
  WHERE rn = 1
),
priced AS (SELECT days.city, days.day, prices.unit_price FROM days ASOF LEFT JOIN prices ON days.listing_id = prices.listing_id AND days.day >= prices.day)
SELECT city, day, count(*) AS listings, count(unit_price) AS priced,
  CASE WHEN count(unit_price) > 0
    THEN ((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(unit_price)) // (2 * count(unit_price))) / 100 END AS avg_price
FROM priced GROUP BY city, day
