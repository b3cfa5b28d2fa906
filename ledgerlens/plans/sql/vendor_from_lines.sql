WITH {normalized}, {extracted}
SELECT id, x_vendor AS vendor, best_score AS score FROM extracted
