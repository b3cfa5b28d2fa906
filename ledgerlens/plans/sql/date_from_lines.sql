WITH {normalized}, {extracted}
SELECT id, x_date AS "date" FROM extracted
