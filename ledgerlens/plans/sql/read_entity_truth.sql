-- Truth per scan: JSON object (company, else vendor) or lines 1, 2 and 4.
WITH c AS (
  SELECT regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.txt$', '') AS id,
         regexp_replace(content, '^\s+|\s+$', '', 'g') AS body
  FROM entity_truth),
p AS (
  SELECT id, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS js FROM c),
j AS (
  SELECT id, js,
         coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
         CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split_regex(body, '\r\n|\r|\n') END AS ls
  FROM p)
SELECT id,
  CASE WHEN is_obj THEN CASE WHEN json_extract_string(js, '$.company') <> '' THEN json_extract_string(js, '$.company')
                             ELSE json_extract_string(js, '$.vendor') END
       ELSE regexp_replace(ls[1], '^\s+|\s+$', '', 'g') END AS vendor,
  CASE WHEN is_obj THEN json_extract_string(js, '$.date') ELSE regexp_replace(ls[2], '^\s+|\s+$', '', 'g') END AS "date",
  CASE WHEN is_obj THEN json_extract_string(js, '$.total') ELSE regexp_replace(ls[4], '^\s+|\s+$', '', 'g') END AS total
FROM j
