WITH {normalized}, {stats}, {latest},
scoring AS (SELECT * FROM lnorm WHERE starts_with(id, 'cord_') ORDER BY id LIMIT 500),
{verdicts}
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE predicted = 1) AS BIGINT) AS flagged,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted = 1) / count(*) END AS fp_rate,
       coalesce(count(*) FILTER (WHERE predicted = 1) / count(*) > 0.15, false) AS warning
FROM verdicts
