-- Trailing "(...dddd...)" registration suffixes removed once and repeatedly.
WITH {normalized}
SELECT id, vendor,
  nullif(regexp_replace(vendor, '\s*\([^)]*[0-9]{4,}[^)]*\)\s*$', ''), '') AS vendor_once,
  nullif(regexp_replace(vendor, '(\s*\([^)]*[0-9]{4,}[^)]*\)\s*)+$', ''), '') AS vendor_repeated
FROM norm WHERE vendor IS NOT NULL
