SELECT id, fields['vendor'] AS vendor, fields['date'] AS "date", fields['total'] AS total,
       CASE WHEN regexp_full_match(regexp_replace(fields['total'], '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(regexp_replace(fields['total'], '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(fields['total'], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_num,
       label.is_forged AS is_forged, label.fraud_type AS fraud_type, image_path, split
FROM receipts
