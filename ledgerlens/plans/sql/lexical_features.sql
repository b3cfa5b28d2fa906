WITH {labelled},
t AS (SELECT id, split, is_forged, lines, array_to_string(lines, chr(10)) AS text FROM labelled),
c AS (SELECT *, len(lines) AS nl, length(text) AS nc, len(regexp_extract_all(text, '\S+')) AS nw, lower(text) AS low FROM t)
SELECT id, split, CAST(is_forged AS INTEGER) AS is_forged,
  CAST(nl AS INTEGER) AS n_lines, CAST(nc AS INTEGER) AS n_chars, CAST(nw AS INTEGER) AS n_words,
  CASE WHEN nl > 0 THEN nc / nl ELSE 0.0 END AS avg_line_len,
  CASE WHEN nw > 0 THEN nc / nw ELSE 0.0 END AS avg_word_len,
  CAST(length(regexp_replace(text, '[^0-9]', '', 'g')) AS INTEGER) AS digit_count,
  CAST(len(regexp_extract_all(text, '\b[0-9]+[.,][0-9]{2}\b')) AS INTEGER) AS amount_like_count,
  CAST(len(regexp_extract_all(text, '\b[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4}\b')) AS INTEGER) AS date_like_count,
  CAST(regexp_matches(low, '\btotal\b') AS INTEGER) AS has_total_word,
  CAST(regexp_matches(low, '\btax\b') AS INTEGER) AS has_tax_word,
  CAST(regexp_matches(low, '\binvoice\b') AS INTEGER) AS has_invoice_word,
  CAST(regexp_matches(low, '\bcash\b') AS INTEGER) AS has_cash_word,
  CAST(regexp_matches(low, '\bchange\b') AS INTEGER) AS has_change_word,
  CAST(regexp_matches(low, '\bsubtotal\b') AS INTEGER) AS has_subtotal_word,
  CAST(nc = 0 AS INTEGER) AS empty_text,
  CAST(nw <= 3 AS INTEGER) AS very_short_text
FROM c
