WITH {normalized},
w AS (SELECT id, split, is_forged, text, len(regexp_extract_all(text, '\S+')) AS n_words FROM norm)
SELECT id, split, is_forged, CAST(n_words AS INTEGER) AS n_words,
       regexp_replace(text, '^\s+|\s+$', '', 'g') = '' AS empty_text
FROM w WHERE n_words <= 3
