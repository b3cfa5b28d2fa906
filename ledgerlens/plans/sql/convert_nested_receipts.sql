-- Nested ground truth flattened to lines (word lines, menu items, sub-total, total), repeats dropped.
WITH s AS (
  SELECT sample_index, split, valid_line,
         CASE WHEN json_valid(ground_truth) THEN json_extract(CAST(ground_truth AS JSON), '$.gt_parse') END AS gt
  FROM nested_samples),
m AS (
  SELECT *,
    CASE json_type(gt, '$.menu') WHEN 'ARRAY' THEN CAST(json_extract(gt, '$.menu') AS JSON[])
                                 WHEN 'OBJECT' THEN [json_extract(gt, '$.menu')] ELSE []::JSON[] END AS menu,
    list_transform(
      list_filter(coalesce(valid_line, []),
                  lambda ln: len(list_filter(list_transform(ln.words, lambda w: regexp_replace(w.text, '^\s+|\s+$', '', 'g')),
                                             lambda t: t <> '')) > 0),
      lambda ln: array_to_string(list_filter(list_transform(ln.words, lambda w: regexp_replace(w.text, '^\s+|\s+$', '', 'g')),
                                             lambda t: t <> ''), ' ')) AS word_lines
  FROM s),
l AS (
  SELECT *,
    list_concat(
      word_lines,
      list_filter(list_concat(
        flatten(list_transform(menu, lambda it: [regexp_replace(CASE WHEN json_type(it, '$.nm') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(it, '$.nm') AS VARCHAR) ELSE json_extract_string(it, '$.nm') END, '^\s+|\s+$', '', 'g'), regexp_replace(CASE WHEN json_type(it, '$.cnt') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(it, '$.cnt') AS VARCHAR) ELSE json_extract_string(it, '$.cnt') END, '^\s+|\s+$', '', 'g'), regexp_replace(CASE WHEN json_type(it, '$.price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(it, '$.price') AS VARCHAR) ELSE json_extract_string(it, '$.price') END, '^\s+|\s+$', '', 'g'), regexp_replace(CASE WHEN json_type(it, '$.unitprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(it, '$.unitprice') AS VARCHAR) ELSE json_extract_string(it, '$.unitprice') END, '^\s+|\s+$', '', 'g'), regexp_replace(CASE WHEN json_type(it, '$.discountprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(it, '$.discountprice') AS VARCHAR) ELSE json_extract_string(it, '$.discountprice') END, '^\s+|\s+$', '', 'g')])),
        [regexp_replace(CASE WHEN json_type(gt, '$.sub_total.subtotal_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.subtotal_price') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.subtotal_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.sub_total.discount_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.discount_price') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.discount_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.sub_total.service_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.service_price') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.service_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.sub_total.othersvc_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.othersvc_price') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.othersvc_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.sub_total.tax_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.tax_price') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.tax_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.sub_total.etc') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.sub_total.etc') AS VARCHAR) ELSE json_extract_string(gt, '$.sub_total.etc') END, '^\s+|\s+$', '', 'g')],
        [regexp_replace(CASE WHEN json_type(gt, '$.total.total_price') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.total.total_price') AS VARCHAR) ELSE json_extract_string(gt, '$.total.total_price') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.total.cashprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.total.cashprice') AS VARCHAR) ELSE json_extract_string(gt, '$.total.cashprice') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.total.changeprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.total.changeprice') AS VARCHAR) ELSE json_extract_string(gt, '$.total.changeprice') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.total.creditcardprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.total.creditcardprice') AS VARCHAR) ELSE json_extract_string(gt, '$.total.creditcardprice') END, '^\s+|\s+$', '', 'g'),
      regexp_replace(CASE WHEN json_type(gt, '$.total.emoneyprice') IN ('ARRAY', 'OBJECT') THEN CAST(json_extract(gt, '$.total.emoneyprice') AS VARCHAR) ELSE json_extract_string(gt, '$.total.emoneyprice') END, '^\s+|\s+$', '', 'g')]), lambda v: v IS NOT NULL AND v <> '')) AS all_lines,
    regexp_replace(json_extract_string(gt, '$.total.total_price'), '^\s+|\s+$', '', 'g') AS total
  FROM m)
SELECT 'cord_' || split || '_' || printf('%05d', sample_index) AS id, split,
  list_filter(all_lines, lambda x, i: list_position(all_lines, x) = i) AS ocr_lines,
  CAST(NULL AS VARCHAR) AS vendor, CAST(NULL AS VARCHAR) AS "date",
  CASE WHEN total <> '' THEN total END AS total,
  0 AS is_forged, len(all_lines) = 0 AS empty
FROM l
