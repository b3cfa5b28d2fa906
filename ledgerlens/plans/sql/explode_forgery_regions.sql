WITH {regions}
SELECT image, split, region_no, x, y, w, h, entity_type, mod_types FROM regions
