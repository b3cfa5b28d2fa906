-- Flag, score and ordered reasons from vendor and global robust z-scores (t = 3.5).
WITH {normalized}, {train_stats},
z AS (
  SELECT id, total_num, vendor_count,
         total_num IS NULL AS missing,
         total_num IS NOT NULL AND vendor_count IS NOT NULL AND vendor_median IS NOT NULL
           AND vendor_mad IS NOT NULL AND vendor_count >= 5 AS use_vendor,
         0.6745 * (total_num - vendor_median) / vendor_mad AS zv,
         0.6745 * (total_num - global_median) / global_mad AS zg,
         global_median IS NOT NULL AS has_global
  FROM joined),
f AS (
  SELECT *, NOT missing AND NOT use_vendor AND has_global AS use_global,
         NOT missing AND vendor_count IS NOT NULL AND vendor_count <= 2 AND total_num >= 300 AS rare
  FROM z),
s AS (
  SELECT *,
    (CASE WHEN missing THEN 2.0 ELSE 0.0 END)
    + (CASE WHEN use_vendor THEN least(abs(zv) / 3.5, 3.0) ELSE 0.0 END)
    + (CASE WHEN use_global THEN least(abs(zg) / 5.25, 2.0) ELSE 0.0 END)
    + (CASE WHEN use_global AND vendor_count IS NULL THEN 0.5 ELSE 0.0 END)
    + (CASE WHEN rare THEN 1.0 ELSE 0.0 END) AS score
  FROM f)
SELECT id,
  CAST(missing OR (use_vendor AND abs(zv) >= 3.5) OR (use_global AND abs(zg) >= 5.25) OR rare OR score >= 2.5
       AS INTEGER) AS is_forged,
  score,
  list_filter([
    CASE WHEN missing THEN 'missing_total' END,
    CASE WHEN use_vendor THEN 'vendor_z=' || CAST(CAST(zv AS DECIMAL(18, 2)) AS VARCHAR) END,
    CASE WHEN use_vendor AND abs(zv) >= 3.5 THEN 'vendor_total_outlier' END,
    CASE WHEN use_global THEN 'global_z=' || CAST(CAST(zg AS DECIMAL(18, 2)) AS VARCHAR) END,
    CASE WHEN use_global AND abs(zg) >= 5.25 THEN 'global_total_outlier' END,
    CASE WHEN use_global AND vendor_count IS NULL THEN 'unknown_vendor' END,
    CASE WHEN rare THEN 'rare_vendor_high_total' END
  ], lambda r: r IS NOT NULL) AS reasons
FROM s
