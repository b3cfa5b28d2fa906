WITH {labelled},
t AS (SELECT split, is_forged, len(lines) AS n_lines, array_to_string(lines, chr(10)) AS text FROM labelled)
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE is_forged = 1) AS BIGINT) AS forged,
       count(*) FILTER (WHERE is_forged = 1) / count(*) AS forged_rate,
       avg(n_lines) AS mean_lines, avg(length(text)) AS mean_chars,
       avg(len(regexp_extract_all(text, '\S+'))) AS mean_words
FROM t GROUP BY split
