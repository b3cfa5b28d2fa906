WITH {latest},
norm AS (SELECT * FROM lnorm WHERE split = 'test'),
{extracted},
r AS (
  SELECT t_vendor, t_date, t_total,
    CASE WHEN has_fields THEN vendor WHEN len(lines) > 0 THEN x_vendor END AS p_vendor,
    CASE WHEN has_fields THEN "date" WHEN len(lines) > 0 THEN x_date END AS p_date,
    CASE WHEN has_fields THEN total WHEN len(lines) > 0 THEN x_total END AS p_total
  FROM extracted),
n AS (
  SELECT lower(regexp_replace(t_vendor, '^\s+|\s+$', '', 'g')) AS tv, lower(regexp_replace(p_vendor, '^\s+|\s+$', '', 'g')) AS pv,
         lower(regexp_replace(t_date, '^\s+|\s+$', '', 'g')) AS td, lower(regexp_replace(p_date, '^\s+|\s+$', '', 'g')) AS pd,
         lower(regexp_replace(t_total, '^\s+|\s+$', '', 'g')) AS tt, lower(regexp_replace(p_total, '^\s+|\s+$', '', 'g')) AS pt
  FROM r),
a AS (
  SELECT 'vendor' AS field, count(*) FILTER (WHERE tv <> '') AS n, count(*) FILTER (WHERE tv <> '' AND pv = tv) AS m FROM n
  UNION ALL SELECT 'date', count(*) FILTER (WHERE td <> ''), count(*) FILTER (WHERE td <> '' AND pd = td) FROM n
  UNION ALL SELECT 'total', count(*) FILTER (WHERE tt <> ''), count(*) FILTER (WHERE tt <> '' AND pt = tt) FROM n)
SELECT field, CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS matches, CASE WHEN n > 0 THEN m / n END AS rate FROM a
