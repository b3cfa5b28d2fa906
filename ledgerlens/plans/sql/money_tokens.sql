WITH {boxes}, {money}
SELECT id, box_no, cleaned, is_money,
       CASE WHEN is_money THEN CAST(cleaned AS DECIMAL(18, 2)) END AS amount,
       bool_or(contains(text, '$')) OVER (PARTITION BY id) AS file_has_dollar
FROM money
