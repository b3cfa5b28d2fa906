WITH {normalized}
SELECT id, lines, text, vendor, "date", total, is_forged, has_fields, split FROM norm
