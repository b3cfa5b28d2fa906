WITH {normalized}
SELECT id, CAST(len(lines) AS INTEGER) AS n_lines, CAST(length(text) AS INTEGER) AS n_chars,
       CAST(len(regexp_extract_all(text, '\S+')) AS INTEGER) AS n_words,
       CASE WHEN len(lines) > 0 THEN length(text) / len(lines) ELSE 0.0 END AS avg_line_len
FROM norm
