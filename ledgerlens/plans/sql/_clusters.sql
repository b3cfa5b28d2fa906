walk AS (
  SELECT id, rr, [{'s': y_mid, 'n': 1, 'm': [rr]}] AS lines FROM boxes WHERE rr = 1
  UNION ALL
  SELECT b.id, b.rr,
    CASE WHEN coalesce(list_position(list_transform(w.lines, lambda l: abs(l.s / l.n - b.y_mid) <= 8), true), 0) = 0
         THEN list_append(w.lines, {'s': b.y_mid, 'n': 1, 'm': [b.rr]})
         ELSE list_transform(w.lines, lambda l, i:
                CASE WHEN i = list_position(list_transform(w.lines, lambda q: abs(q.s / q.n - b.y_mid) <= 8), true)
                     THEN {'s': l.s + b.y_mid, 'n': l.n + 1, 'm': list_append(l.m, b.rr)} ELSE l END)
    END
  FROM walk w JOIN boxes b ON b.id = w.id AND b.rr = w.rr + 1),
final AS (
  SELECT id, lines FROM walk w
  WHERE rr = (SELECT max(rr) FROM boxes x WHERE x.id = w.id)),
created AS (
  SELECT id, generate_subscripts(lines, 1) AS created, unnest(lines) AS l FROM final),
numbered AS (
  SELECT id, l.s / l.n AS y, l.m AS members,
         CAST(row_number() OVER (PARTITION BY id ORDER BY l.s / l.n, created) AS INTEGER) AS line_no
  FROM created),
clusters AS (
  SELECT n.id, n.line_no, n.y,
         list(b.box_no ORDER BY b.x_mid, b.rr) AS box_nos,
         string_agg(b.text, ' | ' ORDER BY b.x_mid, b.rr) AS text
  FROM numbered n, unnest(n.members) AS u(r) JOIN boxes b ON b.id = n.id AND b.rr = u.r
  GROUP BY n.id, n.line_no, n.y)
