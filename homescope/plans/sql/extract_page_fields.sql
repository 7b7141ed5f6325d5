-- Listing fields of detail pages with status 200 and a body.
WITH pg AS (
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
)
SELECT * FROM pg
