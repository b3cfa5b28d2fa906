-- Arrivals per scan day and vendor, resends (same id and arrival time) counted once.
WITH {normalized},
arrivals AS (SELECT DISTINCT ON (id, received_at) id, received_at, scanned_at, vendor FROM norm
             WHERE CAST(received_at AS TIMESTAMP) <= CAST(CAST(scanned_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 90 DAY)
SELECT CAST(scanned_at AS DATE) AS scan_day, vendor, CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals GROUP BY CAST(scanned_at AS DATE), vendor
