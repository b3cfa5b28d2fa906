-- Seeds walk each scan in reading order: a box more than 8 px below the last
-- seed starts a line of every box within 8 px of it.
WITH RECURSIVE {boxes},
walk AS (
  SELECT id, rr, y_mid AS last_y, true AS is_seed FROM boxes WHERE rr = 1
  UNION ALL
  SELECT b.id, b.rr,
         CASE WHEN b.y_mid - w.last_y > 8 THEN b.y_mid ELSE w.last_y END,
         b.y_mid - w.last_y > 8
  FROM walk w JOIN boxes b ON b.id = w.id AND b.rr = w.rr + 1),
seeds AS (
  SELECT s.id, s.box_no AS seed_box_no, s.y_mid AS y,
         CAST(row_number() OVER (PARTITION BY s.id ORDER BY s.rr) AS INTEGER) AS line_no
  FROM walk w JOIN boxes s ON s.id = w.id AND s.rr = w.rr WHERE w.is_seed)
SELECT s.id, s.line_no, s.seed_box_no, s.y,
       list(b.box_no ORDER BY b.x_mid, b.rr) AS box_nos,
       string_agg(b.text, ' ' ORDER BY b.x_mid, b.rr) AS text
FROM seeds s JOIN boxes b ON b.id = s.id AND abs(b.y_mid - s.y) <= 8
GROUP BY s.id, s.line_no, s.seed_box_no, s.y
