WITH {normalized}, {train_stats}
SELECT id, vendor, total_num,
  CASE WHEN total_num IS NULL THEN 0.8
       WHEN vendor_count >= 5 THEN 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (total_num - vendor_median) / vendor_mad) - 3.5)))
       WHEN global_median IS NULL THEN 0.1
       ELSE 1.0 / (1.0 + exp(-0.5 * (abs(0.6745 * (total_num - global_median) / (1.5 * global_mad)) - 3.5)))
  END AS rule_prob
FROM joined
