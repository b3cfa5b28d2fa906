WITH {normalized}
SELECT id, total, total_num FROM norm
