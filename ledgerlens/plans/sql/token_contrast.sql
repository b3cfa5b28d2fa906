WITH {labelled}, {tokens},
c AS (SELECT token, count(*) FILTER (WHERE is_forged = 1) AS f, count(*) FILTER (WHERE is_forged = 0) AS g
      FROM tokens GROUP BY token)
SELECT token, CAST(f AS BIGINT) AS forged_count, CAST(g AS BIGINT) AS genuine_count, CAST(f - g AS BIGINT) AS diff
FROM c WHERE f + g >= 5
