tokens AS (
  SELECT is_forged, unnest(list_filter(list_transform(regexp_split_to_array(lower(array_to_string(lines, chr(10))), '\s+'),
                                                      lambda p: regexp_replace(p, '[^\p{L}\p{Nd}./:\-]', '', 'g')),
                                       lambda p: p <> '')) AS token
  FROM labelled)
