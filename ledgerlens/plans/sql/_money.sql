money AS (
  SELECT *, regexp_full_match(cleaned, '[0-9]+\.[0-9]{2}') AS is_money
  FROM (SELECT *, regexp_replace(regexp_replace(text, 'RM|rm|Rm|\$|,', '', 'g'), '^\s+|\s+$', '', 'g') AS cleaned
        FROM boxes)
)
