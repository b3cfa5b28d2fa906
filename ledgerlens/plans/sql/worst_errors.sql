-- The ten least confident false negatives and most confident false positives
-- of the rules-only scores on labelled test receipts.
WITH {normalized}, {stats}, {tuned}, {latest},
test_rows AS (SELECT * FROM lnorm WHERE split = 'test' AND NOT starts_with(id, 'cord_') AND label_value IS NOT NULL),
test_scored AS (
  SELECT t.id, t.label_value AS label,
         CAST(0.6 AS DOUBLE) * CAST(0.1 AS DOUBLE) + CAST(0.4 AS DOUBLE) * v.rule_prob AS forged_prob
  FROM test_rows t JOIN (
    SELECT tr.id, CASE WHEN tr.total_num IS NULL THEN 0.8
         WHEN vs.count >= 5 THEN 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (tr.total_num - vs.median) / vs.mad) - 3.5)))
         WHEN gs.median IS NULL THEN 0.1
         ELSE 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (tr.total_num - gs.median) / (1.5 * gs.mad)) - 3.5))) END AS rule_prob
    FROM test_rows tr
    LEFT JOIN (SELECT * FROM stats WHERE NOT is_global) vs ON tr.vendor = vs.vendor
    LEFT JOIN (SELECT * FROM stats WHERE is_global) gs ON true) v ON v.id = t.id),
flagged AS (SELECT s.*, CAST(s.forged_prob >= chosen.t AS INTEGER) AS pred FROM test_scored s, chosen),
fn AS (SELECT 'false_negative' AS kind, id, forged_prob, label,
              row_number() OVER (ORDER BY forged_prob ASC, id ASC) AS r
       FROM flagged WHERE label = 1 AND pred = 0),
fp AS (SELECT 'false_positive' AS kind, id, forged_prob, label,
              row_number() OVER (ORDER BY forged_prob DESC, id ASC) AS r
       FROM flagged WHERE label = 0 AND pred = 1)
SELECT kind, CAST(r AS INTEGER) AS rank, id, forged_prob, CAST(label AS INTEGER) AS label FROM fn WHERE r <= 10
UNION ALL
SELECT kind, CAST(r AS INTEGER), id, forged_prob, CAST(label AS INTEGER) FROM fp WHERE r <= 10
