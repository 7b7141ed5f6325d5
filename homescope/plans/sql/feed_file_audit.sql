-- Per export file: stored, distinct, repeated, missing and bad lines.
SELECT file_name, count(*) AS stored_lines, count(DISTINCT line_no) AS distinct_lines,
  count(*) - count(DISTINCT line_no) AS repeated_lines, max(line_no) AS max_line_no,
  max(line_no) - count(DISTINCT line_no) AS missing_lines,
  count(*) FILTER (WHERE NOT coalesce(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false)) AS bad_lines,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM listing_feed GROUP BY file_name
