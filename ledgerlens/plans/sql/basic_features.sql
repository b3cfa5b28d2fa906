WITH {normalized},
rows_in AS (SELECT *, row_number() OVER () AS __row FROM norm),
{dated},
freq AS (SELECT vendor, count(*) AS f FROM norm WHERE vendor IS NOT NULL GROUP BY vendor)
SELECT d.id, d.total_num,
       CASE WHEN d.total_num > -1 THEN ln(1 + d.total_num) END AS log_total,
       CAST(fr.f AS BIGINT) AS vendor_freq,
       CAST(year(parsed_date) AS INTEGER) AS year, CAST(month(parsed_date) AS INTEGER) AS month,
       CAST(day(parsed_date) AS INTEGER) AS day
FROM dated d LEFT JOIN freq fr ON d.vendor = fr.vendor
