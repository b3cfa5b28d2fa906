WITH {normalized},
base AS (
  SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
         CAST(count(*) FILTER (WHERE image_path IS NULL) AS BIGINT) AS null_image_path,
         CAST(count(*) FILTER (WHERE text = '') AS BIGINT) AS empty_text
  FROM norm),
nl AS (SELECT CAST(count(*) FILTER (WHERE ocr_lines IS NULL) AS BIGINT) AS null_lines FROM receipts),
dist AS (SELECT CAST(count(*) AS BIGINT) AS n_distinct FROM (SELECT DISTINCT * FROM receipts))
SELECT n_rows, n_ids, n_rows - n_ids AS repeated_ids, n_rows - n_distinct AS exact_repeats,
       null_image_path, null_lines, empty_text
FROM base, nl, dist
