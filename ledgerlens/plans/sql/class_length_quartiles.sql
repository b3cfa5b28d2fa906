-- Quartiles interpolated as (hi_pos - pos) * lower + (pos - lo_pos) * upper, whiskers at 1.5 IQR.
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
  UNION ALL SELECT is_forged, 'avg_line_len', avg_line_len FROM m),
s AS (SELECT is_forged, measure, list(v ORDER BY v) AS xs, count(*) AS n FROM v GROUP BY is_forged, measure),
q AS (
  SELECT *, list_transform([0.25, 0.5, 0.75], lambda p:
    CASE WHEN floor((n - 1) * p) = ceil((n - 1) * p)
              OR xs[CAST(floor((n - 1) * p) AS BIGINT) + 1] = xs[CAST(ceil((n - 1) * p) AS BIGINT) + 1]
         THEN xs[CAST(floor((n - 1) * p) AS BIGINT) + 1]
         ELSE (ceil((n - 1) * p) - (n - 1) * p) * xs[CAST(floor((n - 1) * p) AS BIGINT) + 1]
              + ((n - 1) * p - floor((n - 1) * p)) * xs[CAST(ceil((n - 1) * p) AS BIGINT) + 1] END) AS qs
  FROM s),
b AS (SELECT is_forged, measure, xs, qs[1] AS q1, qs[2] AS median, qs[3] AS q3, qs[3] - qs[1] AS iqr FROM q)
SELECT CAST(is_forged AS INTEGER) AS is_forged, measure, q1, median, q3,
  list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * iqr)) AS whisker_low,
  list_max(list_filter(xs, lambda x: x <= q3 + 1.5 * iqr)) AS whisker_high,
  CAST(len(list_filter(xs, lambda x: x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr)) AS BIGINT) AS outliers
FROM b
