WITH {normalized},
c AS (SELECT id, lines, list_filter(list_transform(lines, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                    lambda x: x <> '') AS clean_lines FROM norm)
SELECT id, clean_lines, CAST(len(lines) - len(clean_lines) AS INTEGER) AS n_removed FROM c
