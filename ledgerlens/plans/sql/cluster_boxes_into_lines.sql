-- A box joins the first line (creation order) whose running mean y is within 8 px.
WITH RECURSIVE {boxes}, {clusters}
SELECT id, line_no, y, box_nos, text FROM clusters
