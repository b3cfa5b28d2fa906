WITH {normalized}, {extracted}
SELECT id, x_total AS total FROM extracted
