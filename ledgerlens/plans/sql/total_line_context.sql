WITH RECURSIVE {boxes}, {clusters}
SELECT c.id, c.line_no, c.text, n1.text AS next_1, n2.text AS next_2, n3.text AS next_3
FROM clusters c
LEFT JOIN clusters n1 ON n1.id = c.id AND n1.line_no = c.line_no + 1
LEFT JOIN clusters n2 ON n2.id = c.id AND n2.line_no = c.line_no + 2
LEFT JOIN clusters n3 ON n3.id = c.id AND n3.line_no = c.line_no + 3
WHERE contains(lower(c.text), 'total') OR contains(lower(c.text), 'amount due')
