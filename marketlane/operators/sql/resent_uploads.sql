-- Uploads whose distinct (line_no, raw) content equals an earlier upload's.
WITH content AS (
  SELECT upload_id, MIN(received_at) AS received_at,
         list_sort(list(DISTINCT {'line_no': line_no, 'raw': raw})) AS body
  FROM catalog_lines GROUP BY upload_id
), ranked AS (
  SELECT upload_id, body, len(body) AS lines,
         FIRST_VALUE(upload_id) OVER (PARTITION BY body ORDER BY received_at, upload_id) AS first_upload_id
  FROM content
)
SELECT upload_id, first_upload_id, CAST(lines AS BIGINT) AS lines FROM ranked WHERE upload_id <> first_upload_id
