WITH {labelled}
SELECT id, split, image_path FROM labelled WHERE image_path NOT IN (SELECT path FROM image_files)
