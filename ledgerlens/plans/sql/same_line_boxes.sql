WITH {boxes}
SELECT a.id, a.box_no,
       list(b.box_no ORDER BY b.x_mid, b.rr) AS line_box_nos,
       string_agg(b.text, ' ' ORDER BY b.x_mid, b.rr) AS line_text
FROM boxes a JOIN boxes b ON a.id = b.id AND abs(a.y_mid - b.y_mid) <= 8
GROUP BY a.id, a.box_no
