-- Parsed boxes of well-formed box files with their reading rank rr.
parsed_boxes AS (
  WITH kept AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS parts
  FROM box_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''),
checked AS (
  SELECT *, len(parts) >= 8 AND len(list_filter(parts[1:8], lambda p: regexp_full_match(p, '\s*[+-]?[0-9]+\s*'))) = 8 AS ok,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS box_no
  FROM kept),
good AS (
  SELECT * FROM checked WHERE file_name NOT IN (SELECT file_name FROM checked WHERE NOT ok)),
coords AS (
  SELECT regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.txt$', '') AS id,
         CAST(box_no AS INTEGER) AS box_no,
         regexp_replace(array_to_string(parts[9:], ','), '^\s+|\s+$', '', 'g') AS text,
         list_transform(parts[1:8], lambda p: CAST(trim(p) AS INTEGER)) AS c
  FROM good)
  SELECT id, box_no, text,
         least(c[1], c[3], c[5], c[7]) AS x_min, greatest(c[1], c[3], c[5], c[7]) AS x_max,
         least(c[2], c[4], c[6], c[8]) AS y_min, greatest(c[2], c[4], c[6], c[8]) AS y_max,
         (least(c[1], c[3], c[5], c[7]) + greatest(c[1], c[3], c[5], c[7])) / 2.0 AS x_mid,
         (least(c[2], c[4], c[6], c[8]) + greatest(c[2], c[4], c[6], c[8])) / 2.0 AS y_mid
  FROM coords
),
boxes AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY y_mid, x_mid, box_no) AS INTEGER) AS rr
  FROM parsed_boxes
)
