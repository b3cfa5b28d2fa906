-- Boxes up to 120 px below each anchor, cut into lines by distance from each
-- line's first box; the first of four lines not next to cash/change gives its
-- rightmost money box.
WITH RECURSIVE {boxes}, {money},
pairs AS (
  SELECT a.id, a.box_no AS anchor, b.rr, b.y_mid, b.x_mid, b.text, b.is_money, b.cleaned,
         row_number() OVER (PARTITION BY a.id, a.box_no ORDER BY b.rr) AS k
  FROM money a JOIN money b ON a.id = b.id AND b.y_mid > a.y_mid AND b.y_mid <= a.y_mid + 120),
walk AS (
  SELECT id, anchor, k, 1 AS line, y_mid AS y0 FROM pairs WHERE k = 1
  UNION ALL
  SELECT p.id, p.anchor, p.k,
         CASE WHEN abs(p.y_mid - w.y0) > 8 THEN w.line + 1 ELSE w.line END,
         CASE WHEN abs(p.y_mid - w.y0) > 8 THEN p.y_mid ELSE w.y0 END
  FROM walk w JOIN pairs p ON p.id = w.id AND p.anchor = w.anchor AND p.k = w.k + 1),
lines AS (
  SELECT p.id, p.anchor, w.line,
         lower(string_agg(p.text, ' ' ORDER BY p.x_mid, p.rr)) AS low,
         arg_max(p.cleaned, {'x': p.x_mid, 'r': p.rr}) FILTER (WHERE p.is_money) AS money
  FROM pairs p JOIN walk w ON w.id = p.id AND w.anchor = p.anchor AND w.k = p.k
  WHERE w.line <= 4
  GROUP BY p.id, p.anchor, w.line),
flagged AS (
  SELECT *, contains(low, 'cash') OR contains(low, 'change') AS bad,
         lag(contains(low, 'cash') OR contains(low, 'change')) OVER (PARTITION BY id, anchor ORDER BY line) AS prev_bad
  FROM lines),
pick AS (
  SELECT id, anchor,
         arg_min(money, line) FILTER (WHERE NOT bad AND NOT coalesce(prev_bad, false) AND money IS NOT NULL) AS below_amount
  FROM flagged GROUP BY id, anchor)
SELECT m.id, m.box_no, p.below_amount
FROM money m LEFT JOIN pick p ON p.id = m.id AND p.anchor = m.box_no
