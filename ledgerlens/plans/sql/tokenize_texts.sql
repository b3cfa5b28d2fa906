WITH {normalized}
SELECT id, list_filter(list_transform(regexp_split_to_array(lower(text), '\s+'),
                                      lambda p: regexp_replace(p, '[^\p{L}\p{Nd}./:\-]', '', 'g')),
                       lambda p: p <> '') AS tokens
FROM norm
