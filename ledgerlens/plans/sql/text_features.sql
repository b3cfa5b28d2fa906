WITH {normalized},
a AS (SELECT id, text, list_transform(regexp_extract_all(text, '\b[0-9]+[.,][0-9]{2}\b'),
                                      lambda m: CAST(replace(m, ',', '.') AS DOUBLE)) AS amts,
             length(text) AS nc, length(regexp_replace(text, '[^0-9]', '', 'g')) AS dc FROM norm)
SELECT id, CAST(nc AS INTEGER) AS n_chars,
  CAST(length(text) - length(replace(text, chr(10), '')) + 1 AS INTEGER) AS n_lines,
  CAST(len(regexp_extract_all(text, '\S+')) AS INTEGER) AS n_words,
  CAST(dc AS INTEGER) AS digit_count,
  CAST(len(amts) AS INTEGER) AS amount_count,
  CAST(len(regexp_extract_all(text, '\b[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4}\b')) AS INTEGER) AS date_count,
  CAST(regexp_matches(text, '(?i)\btotal\b') AS INTEGER) AS has_total,
  CAST(regexp_matches(text, '(?i)\btax\b') OR regexp_matches(text, '(?i)\bgst\b') AS INTEGER) AS has_tax,
  CAST(regexp_matches(text, '(?i)\bdate\b') AS INTEGER) AS has_date_kw,
  CAST(regexp_matches(text, '(?i)\bcash\b') AS INTEGER) AS has_cash,
  dc / greatest(nc, 1) AS digit_ratio,
  coalesce(list_max(amts), 0.0) AS max_amount,
  CASE WHEN len(amts) > 0 THEN list_reduce(list_prepend(0.0, amts), lambda acc, x: acc + x) / len(amts) ELSE 0.0 END AS mean_amount,
  ln(1 + coalesce(list_max(amts), 0.0)) AS log_max_amount
FROM a
