SELECT path,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^./]*$', '') AS stem,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext,
       CASE WHEN regexp_matches(path, '^findit/[^/]+/') THEN regexp_extract(path, '^findit/([^/]+)/', 1) END AS split,
       width, height, length, (width > 0 AND height > 0) AS readable
FROM image_files
