WITH {normalized}, {stats}, {tuned}
SELECT tf.threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, f1,
       abs(tf.threshold - chosen.t) < 1e-9 AS chosen
FROM tf, chosen
