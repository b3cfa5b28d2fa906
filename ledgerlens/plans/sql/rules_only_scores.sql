WITH {normalized}, {stats}, {tuned}
SELECT id, score AS forged_prob, CAST(score >= chosen.t AS INTEGER) AS is_forged FROM scored, chosen
