-- Annotation cells rewritten to JSON: quoted segments become JSON strings,
-- bare True/False/None become true/false/null; then one row per region.
regions_src AS (
  WITH cells AS (
    SELECT image, split, regexp_replace(forgery_annotations, '^\s+|\s+$', '', 'g') AS cell FROM split_manifest),
  segs AS (
    SELECT image, split, cell,
      array_to_string(list_transform(
        regexp_extract_all(cell, '''(?:[^''\\]|\\.)*''?|"(?:[^"\\]|\\.)*"?|[^''"]+'),
        lambda s: CASE
          WHEN starts_with(s, '''') THEN '"' || replace(replace(regexp_replace(s, '^''|''$', '', 'g'), '\''', ''''), '"', '\"') || '"'
          WHEN starts_with(s, '"') THEN s
          ELSE regexp_replace(regexp_replace(regexp_replace(s, '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g'), '\bNone\b', 'null', 'g')
        END), '') AS doc
    FROM cells
    WHERE cell IS NOT NULL AND cell NOT IN ('', '0', '0.0', 'None', 'nan')),
  docs AS (SELECT image, split, CAST(doc AS JSON) AS js FROM segs WHERE json_valid(doc)),
  regs AS (
    SELECT image, split, generate_subscripts(CAST(json_extract(js, '$.regions') AS JSON[]), 1) - 1 AS region_no,
           unnest(CAST(json_extract(js, '$.regions') AS JSON[])) AS r
    FROM docs WHERE json_type(js, '$.regions') = 'ARRAY')
  SELECT image, split, region_no, r,
    json_extract_string(r, '$.shape_attributes.name') AS shape,
    TRY_CAST(json_extract_string(r, '$.shape_attributes.x') AS DOUBLE) AS x,
    TRY_CAST(json_extract_string(r, '$.shape_attributes.y') AS DOUBLE) AS y,
    TRY_CAST(json_extract_string(r, '$.shape_attributes.width') AS DOUBLE) AS w,
    TRY_CAST(json_extract_string(r, '$.shape_attributes.height') AS DOUBLE) AS h
  FROM regs),
regions AS (
  SELECT image, split, CAST(region_no AS INTEGER) AS region_no, x, y, w, h,
    CASE WHEN json_type(r, '$.region_attributes') = 'OBJECT'
              AND list_contains(json_keys(json_extract(r, '$.region_attributes')), 'Entity type')
         THEN json_extract_string(r, '$.region_attributes."Entity type"') ELSE 'Unknown' END AS entity_type,
    CASE WHEN json_type(r, '$.region_attributes."Modified area"') = 'OBJECT'
         THEN list_filter(json_keys(json_extract(r, '$.region_attributes."Modified area"')),
                          lambda k: json_extract_string(json_extract(r, '$.region_attributes."Modified area"'),
                                                        '$."' || k || '"') = 'true')
         ELSE []::VARCHAR[] END AS mod_types
  FROM regions_src
  WHERE shape = 'rect' AND x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL)
