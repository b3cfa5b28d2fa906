WITH {labelled},
t AS (SELECT is_forged, len(lines) AS n_lines, array_to_string(lines, chr(10)) AS text FROM labelled),
m AS (
  SELECT is_forged, CAST(n_lines AS DOUBLE) AS n_lines, CAST(length(text) AS DOUBLE) AS n_chars,
         CAST(len(regexp_extract_all(text, '\S+')) AS DOUBLE) AS n_words,
         CASE WHEN n_lines > 0 THEN length(text) / n_lines ELSE 0.0 END AS avg_line_len
  FROM t),
v AS (
  SELECT is_forged, 'n_lines' AS measure, n_lines AS v FROM m
  UNION ALL SELECT is_forged, 'n_chars', n_chars FROM m
  UNION ALL SELECT is_forged, 'n_words', n_words FROM m
  UNION ALL SELECT is_forged, 'avg_line_len', avg_line_len FROM m)
SELECT CAST(is_forged AS INTEGER) AS is_forged, measure, avg(v) AS mean, CAST((0.5 * quantile_disc(v, 0.5) + 0.5 * -quantile_disc(-(v), 0.5)) AS DOUBLE) AS median,
       CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, max(v) AS max
FROM v GROUP BY is_forged, measure
