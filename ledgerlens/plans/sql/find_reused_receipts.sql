-- Every pair of arrivals is compared on its set of lines.
WITH rows AS (
  SELECT id, received_at,
         list_sort(list_distinct(list_filter(list_transform(ocr_lines, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
                                             lambda x: x IS NOT NULL AND x <> ''))) AS lines,
         CASE WHEN fields['total'] <> '' THEN fields['total'] ELSE total END AS total
  FROM receipts),
arrivals AS (SELECT id, received_at, any_value(lines) AS lines, any_value(total) AS total FROM rows WHERE len(lines) > 0 GROUP BY 1, 2),
pairs AS (
  SELECT l.id, l.received_at, e.id AS earlier_id, e.received_at AS earlier_received_at, l.id = e.id AS same_id,
         len(list_intersect(l.lines, e.lines)) AS common, len(l.lines) + len(e.lines) AS lengths, l.total, e.total AS earlier_total
  FROM arrivals l JOIN arrivals e ON (e.received_at, e.id) < (l.received_at, l.id))
SELECT id, received_at, earlier_id, earlier_received_at, same_id, common / (lengths - common) AS similarity, total, earlier_total
FROM pairs WHERE 5 * common >= 4 * (lengths - common)
