-- Per UTC crawl day: rows, rows more than a day late, largest delay in seconds.
SELECT CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE d > 86400) AS late_rows, max(d) AS max_delay_seconds
FROM (SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(crawled_at)) / 1000000.0) AS BIGINT) AS d FROM listing_crawls)
GROUP BY 1
