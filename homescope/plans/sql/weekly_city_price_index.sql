-- Weekly mean unit price per city and its index against the city's first week.
WITH n AS (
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
    )), r AS (
  SELECT *, CAST(date_trunc('week', CAST(crawled_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start FROM n
  WHERE city IS NOT NULL AND unit_price IS NOT NULL
), k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, week_start, listing_id ORDER BY crawled_at DESC, ingested_at DESC, unit_price) AS rn FROM r) WHERE rn = 1
), g AS (
  SELECT city, week_start, count(*) AS listings,
    sign(CAST(sum(unit_price) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS cents
  FROM k GROUP BY city, week_start
)
SELECT city, week_start, listings, cents / 100 AS avg_price,
  (CASE WHEN (first_value(cents) OVER (PARTITION BY city ORDER BY week_start)) <> 0 THEN sign(CAST((100 * cents) * 100 AS HUGEINT)) * sign(CAST(first_value(cents) OVER (PARTITION BY city ORDER BY week_start) AS HUGEINT)) * ((2 * abs(CAST((100 * cents) * 100 AS HUGEINT)) + abs(CAST(first_value(cents) OVER (PARTITION BY city ORDER BY week_start) AS HUGEINT))) // (2 * abs(CAST(first_value(cents) OVER (PARTITION BY city ORDER BY week_start) AS HUGEINT)))) / 100 END) AS index_value
FROM g
