WITH {normalized},
counts AS (SELECT vendor, CAST(count(*) AS BIGINT) AS count FROM norm WHERE vendor IS NOT NULL GROUP BY vendor)
SELECT CAST(row_number() OVER (ORDER BY count DESC, vendor COLLATE "C") AS INTEGER) AS rank, vendor, count
FROM counts ORDER BY count DESC, vendor COLLATE "C" LIMIT 15
