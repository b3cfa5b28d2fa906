labelled AS (
  WITH m AS (
    SELECT image, split, forged, regexp_replace(regexp_replace(image, '^\s+|\s+$', '', 'g'), '\.[^./]*$', '') AS id
    FROM split_manifest),
  resolved AS (
    SELECT m.image, min_by(f.path, c.pref) AS found
    FROM m
    CROSS JOIN (VALUES (0, '.png'), (1, '.jpg'), (2, '.jpeg')) c(pref, ext)
    JOIN image_files f ON f.path = 'findit/' || m.split || '/' || m.id || c.ext
    GROUP BY m.image)
  SELECT m.id,
         coalesce(r.found, 'findit/' || m.split || '/' || m.image) AS image_path,
         coalesce(list_filter(list_transform(string_split_regex(t.content, '\r\n|\r|\n'),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                              lambda x: x <> ''), []::VARCHAR[]) AS lines,
         CASE WHEN trim(m.forged) IN ('1', 'True') THEN 1 WHEN trim(m.forged) IN ('0', 'False') THEN 0 END AS is_forged,
         m.split
  FROM m
  LEFT JOIN resolved r ON r.image = m.image
  LEFT JOIN split_texts t ON t.split = m.split AND t.file_name = m.id || '.txt'
)
