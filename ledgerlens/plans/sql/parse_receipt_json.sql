-- One row per non-blank line; JSON objects are parsed, anything else is quarantined.
WITH l AS (
  SELECT file, line_no, line,
         coalesce(json_valid(line) AND json_type(CAST(CASE WHEN json_valid(line) THEN line END AS JSON)) = 'OBJECT', false)
           -- NaN and Infinity are not JSON values, even where a lenient parser accepts them.
           AND NOT regexp_matches(line, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]') AS ok
  FROM receipt_json
  WHERE line IS NOT NULL AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''),
j AS (SELECT *, CASE WHEN ok THEN CAST(line AS JSON) END AS js FROM l),
v AS (
  SELECT *,
    json_extract_string(js, '$.id') AS id,
    CASE WHEN json_type(js, '$.ocr_lines') = 'ARRAY' THEN CAST(json_extract(js, '$.ocr_lines') AS VARCHAR[]) END AS ocr_lines,
    CASE WHEN json_type(js, '$.fields') = 'OBJECT' THEN CAST(json_extract(js, '$.fields') AS MAP(VARCHAR, VARCHAR)) END AS fields,
    TRY_CAST(json_extract_string(js, '$.is_forged') AS INTEGER) AS is_forged,
    json_extract_string(js, '$.label.fraud_type') AS fraud_type,
    json_extract_string(js, '$.image_path') AS image_path
  FROM j)
SELECT file, CAST(line_no AS BIGINT) AS line_no, CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
  id, ocr_lines, fields,
  CASE WHEN json_type(js, '$.vendor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN list_filter(regexp_extract_all(line, '"vendor"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1),
                        lambda x: TRY_CAST(x AS DOUBLE) = CAST(json_extract(js, '$.vendor') AS DOUBLE))[1]
       ELSE json_extract_string(js, '$.vendor') END AS vendor,
  CASE WHEN json_type(js, '$.date') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN list_filter(regexp_extract_all(line, '"date"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1),
                        lambda x: TRY_CAST(x AS DOUBLE) = CAST(json_extract(js, '$.date') AS DOUBLE))[1]
       ELSE json_extract_string(js, '$.date') END AS "date",
  CASE WHEN json_type(js, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN list_filter(regexp_extract_all(line, '"total"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1),
                        lambda x: TRY_CAST(x AS DOUBLE) = CAST(json_extract(js, '$.total') AS DOUBLE))[1]
       ELSE json_extract_string(js, '$.total') END AS total,
  is_forged, fraud_type, image_path
FROM v
