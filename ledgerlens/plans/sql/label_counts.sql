WITH {normalized}
SELECT 'is_forged' AS dimension, CAST(is_forged AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count
FROM norm GROUP BY is_forged
UNION ALL
SELECT 'fraud_type', fraud_type, CAST(count(*) AS BIGINT) FROM norm GROUP BY fraud_type
