WITH {labelled}, {tokens},
c AS (SELECT is_forged, token, count(*) AS n FROM tokens WHERE is_forged IS NOT NULL GROUP BY is_forged, token),
r AS (SELECT *, row_number() OVER (PARTITION BY is_forged ORDER BY n DESC, token COLLATE "C") AS rk FROM c)
SELECT CAST(is_forged AS INTEGER) AS is_forged, CAST(rk AS INTEGER) AS rank, token, CAST(n AS BIGINT) AS count
FROM r WHERE rk <= 30
