WITH {labelled}
SELECT id, image_path, lines, CAST(is_forged AS INTEGER) AS is_forged, split FROM labelled WHERE split = 'train'
