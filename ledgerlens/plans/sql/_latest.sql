-- Current version per id (latest arrival), normalised like norm, with its label if any.
lnorm AS (
  SELECT id, lines, vendor, "date", total, is_forged, has_fields, split, label_value,
         t_vendor, t_date, t_total,
    CASE WHEN len(lines) > 0 THEN array_to_string(lines, chr(10))
         ELSE concat_ws(' ',
                CASE WHEN vendor <> '' THEN 'vendor ' || vendor END,
                CASE WHEN "date" <> '' THEN 'date ' || "date" END,
                CASE WHEN total <> '' THEN 'total ' || total END)
    END AS text,
    CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN TRY_CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_num
  FROM (
    SELECT id,
      CASE WHEN ocr_lines IS NULL THEN []::VARCHAR[] ELSE list_filter(ocr_lines, lambda x: x IS NOT NULL) END AS lines,
      CASE WHEN fields['vendor'] IS NOT NULL AND fields['vendor'] <> '' THEN fields['vendor'] ELSE vendor END AS vendor,
      CASE WHEN fields['date'] IS NOT NULL AND fields['date'] <> '' THEN fields['date'] ELSE "date" END AS "date",
      CASE WHEN fields['total'] IS NOT NULL AND fields['total'] <> '' THEN fields['total'] ELSE total END AS total,
      CAST(coalesce(is_forged, label.is_forged, 0) AS INTEGER) AS is_forged,
      coalesce(fields IS NOT NULL AND cardinality(fields) > 0, false) AS has_fields,
      split,
      coalesce(is_forged, label.is_forged) AS label_value,
      CASE WHEN vendor IS NOT NULL AND vendor <> '' THEN vendor ELSE fields['vendor'] END AS t_vendor,
      CASE WHEN "date" IS NOT NULL AND "date" <> '' THEN "date" ELSE fields['date'] END AS t_date,
      CASE WHEN total IS NOT NULL AND total <> '' THEN total ELSE fields['total'] END AS t_total
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS __rn FROM receipts)
    WHERE __rn = 1
  )
)
