-- Line extraction over normalised rows: x_vendor, x_date, x_total.
base AS (
  SELECT *,
         list_filter(list_transform(lines, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda x: x <> '') AS cl
  FROM norm),
scored AS (
  SELECT *,
    list_transform(cl[1:10], lambda x, i: {
      's': greatest(CAST(0.0 AS DOUBLE), CAST(18.0 AS DOUBLE) - CAST(3.0 AS DOUBLE) * (i - 1))
           + (CASE WHEN regexp_matches(lower(x), 'sdn|bhd|s/b|enterprise|enterprises|trading|restaurant|restoran|hardware|mart|supermarket|store|stores|shop|shops|company|co\.|ltd|limited|pte|perniagaan|kedai|perusahaan|pharmacy|clinic|medical|hotel|cafe|bakery|electrical|electronics|food|kopitiam|stationery|books|hypermarket') THEN CAST(12.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)
           + (CAST(-8.0 AS DOUBLE)) * len(list_filter(['date', 'time', 'cashier', 'member', 'tel', 'phone', 'fax', 'tax', 'gst', 'qty', 'amount', 'total', 'change', 'cash', 'invoice', 'receipt', 'bill', 'ref', 'no:', 'thank you', 'www.', 'http', 'subtotal', 'sub-total', 'discount', 'address', 'email', '@'], lambda w: contains(lower(x), w)))
           + (CASE WHEN length(x) BETWEEN 5 AND 60 THEN CAST(0.12 AS DOUBLE) * length(x)
                   WHEN length(x) > 60 THEN CAST(-0.15 AS DOUBLE) * (length(x) - 60)
                   WHEN length(x) < 3 THEN CAST(-100.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)
           + (CASE WHEN length(regexp_replace(x, '[^0-9]', '', 'g')) >= 5 THEN CAST(-10.0 AS DOUBLE)
                   WHEN length(regexp_replace(x, '[^0-9]', '', 'g')) >= 3 THEN CAST(-4.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)
           + (CASE WHEN regexp_matches(x, '\b[0-9]{5}\b') THEN CAST(-15.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)
           + (CASE WHEN regexp_full_match(x, '[0-9\s.\-/]+') THEN CAST(-30.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END),
      'r': -i, 't': x}) AS cands,
    list_transform(cl, lambda x: lower(x)) AS low
  FROM base),
picked AS (
  SELECT *,
    list_sort(cands, 'DESC')[1].t AS best_line, list_sort(cands, 'DESC')[1].s AS best_score,
    coalesce(
      nullif(regexp_extract(array_to_string(cl, chr(10)), '\b[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}\b'), ''),
      nullif(regexp_extract(array_to_string(cl, chr(10)), '\b[0-9]{2}[-/][0-9]{2}[-/][0-9]{4}\b'), ''),
      nullif(regexp_extract(array_to_string(cl, chr(10)), '\b[0-9]{1,2}[-/ ]\w{3,9}[-/ ][0-9]{4}\b'), ''),
      nullif(regexp_extract(array_to_string(cl, chr(10)), '\b[0-9]{2}[-/][0-9]{2}[-/][0-9]{2}\b'), ''),
      nullif(regexp_extract(array_to_string(cl, chr(10)), '\b[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}\b'), '')
    ) AS x_date,
    list_transform([{'kw': 'total sales (inclusive', 'incl': true}, {'kw': 'total sales inclusive', 'incl': true}, {'kw': 'inclusive of gst', 'incl': true}, {'kw': 'total (incl', 'incl': true}, {'kw': 'total incl', 'incl': true}, {'kw': 'total including gst', 'incl': true}, {'kw': 'total inc gst', 'incl': false}, {'kw': 'rounded total', 'incl': false}, {'kw': 'nett total', 'incl': false}, {'kw': 'net total', 'incl': false}, {'kw': 'amount due', 'incl': false}, {'kw': 'grand total', 'incl': false}, {'kw': 'total (rm', 'incl': false}, {'kw': 'total rm', 'incl': false}, {'kw': 'jumlah rm', 'incl': false}, {'kw': 'jumlah', 'incl': false}, {'kw': 'total sales', 'incl': false}, {'kw': 'total', 'incl': false}, {'kw': 'nett', 'incl': false}, {'kw': 'net', 'incl': false}], lambda k:
      list_max(list_transform(
        regexp_extract_all(list_filter(low, lambda l: contains(l, k.kw)
                                       AND (k.incl OR NOT regexp_matches(l, 'cash|change|gst|tax|sub\ total|subtotal|rounding|adjust|discount|service\ charge|tips|qty|quantity|excluding')))[-1],
                           '\b[0-9]{1,6}[.,][0-9]{2}\b'),
        lambda a: CAST(replace(a, ',', '.') AS DECIMAL(18, 2))))) AS kw_best,
    list_max(list_transform(regexp_extract_all(array_to_string(cl, chr(10)), '\b[0-9]{1,6}[.,][0-9]{2}\b'),
                            lambda a: CAST(replace(a, ',', '.') AS DECIMAL(18, 2)))) AS any_best
  FROM scored),
extracted AS (
  SELECT *,
    nullif(regexp_replace(best_line, '\s*\([^)]*[0-9]{4,}[^)]*\)\s*$', ''), '') AS x_vendor,
    CAST(coalesce(list_max(list_filter(kw_best, lambda v: v IS NOT NULL)), any_best) AS VARCHAR) AS x_total
  FROM picked
)
