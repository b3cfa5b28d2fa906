WITH {normalized}, {stats}, {latest},
scoring AS (SELECT * FROM lnorm WHERE split = 'test' AND NOT starts_with(id, 'cord_') AND label_value IS NOT NULL),
{verdicts},
per AS (SELECT rule_prob AS s, count(*) FILTER (WHERE label_value = 1) AS pos,
               count(*) FILTER (WHERE label_value = 0) AS neg FROM verdicts GROUP BY rule_prob),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT CAST(coalesce(sum(pos + neg), 0) AS BIGINT) AS n, CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum
