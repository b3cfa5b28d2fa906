WITH {boxes}, {money},
cands AS (
  SELECT a.id, a.box_no, arg_min({'n': b.box_no, 'c': b.cleaned}, {'x': b.x_mid, 'r': b.rr}) AS best
  FROM money a JOIN money b
    ON a.id = b.id AND abs(a.y_mid - b.y_mid) <= 8 AND b.x_mid > a.x_mid AND b.is_money
  GROUP BY a.id, a.box_no)
SELECT m.id, m.box_no, c.best.n AS right_box_no, c.best.c AS right_amount
FROM money m LEFT JOIN cands c ON m.id = c.id AND m.box_no = c.box_no
