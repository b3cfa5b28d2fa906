-- Sublinear TF-IDF over train documents (one per current id), unit length per document.
WITH {latest},
docs AS (SELECT id, text FROM lnorm WHERE split = 'train'),
toks AS (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}\p{Pc}]{2,}') AS t FROM docs),
terms AS (
  SELECT id, unnest(list_concat(t, CASE WHEN len(t) >= 2
                                        THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])
                                        ELSE []::VARCHAR[] END)) AS term
  FROM toks),
counts AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY id, term),
n AS (SELECT count(*) AS n FROM docs),
per_term AS (SELECT term, count(*) AS df, sum(tf) AS total FROM counts GROUP BY term),
floor_df AS (SELECT CASE WHEN count(*) FILTER (WHERE df >= 2) > 0 THEN 2 ELSE 1 END AS m FROM per_term),
vocab AS (
  SELECT p.term, p.df, ln((1.0 + n.n) / (1.0 + p.df)) + 1.0 AS idf
  FROM per_term p, n, floor_df f WHERE p.df >= f.m
  ORDER BY p.total DESC, p.term COLLATE "C" LIMIT 4000),
w AS (SELECT c.id, c.term, c.tf, v.idf, (1.0 + ln(c.tf)) * v.idf AS raw FROM counts c JOIN vocab v ON c.term = v.term)
SELECT id, term, CAST(tf AS INTEGER) AS tf, idf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM w
