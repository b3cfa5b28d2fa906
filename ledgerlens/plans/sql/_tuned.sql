-- Rules-only scores of every row, F1 per grid threshold on the train rows and the chosen threshold.
scoring AS (SELECT * FROM norm),
{verdicts},
grid AS (SELECT k / 20.0 AS threshold FROM range(1, 19) t(k)),
scored AS (
  SELECT id, split, is_forged AS label,
         CAST(0.6 AS DOUBLE) * CAST(0.1 AS DOUBLE) + CAST(0.4 AS DOUBLE) * rule_prob AS score
  FROM verdicts),
tuned AS (
  SELECT g.threshold,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 0) AS fp,
         count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn
  FROM grid g, (SELECT * FROM scored WHERE split = 'train') s GROUP BY g.threshold),
tf AS (SELECT *, CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM tuned),
best AS (SELECT max(f1) AS best_f1, arg_min(threshold, {'f': -f1, 't': threshold}) AS best_t FROM tf),
chosen AS (SELECT CASE WHEN best_f1 > 0 THEN best_t ELSE 0.3 END AS t FROM best)
