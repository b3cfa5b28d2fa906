-- Box order beats pattern order: the first hit at or after a "date" box,
-- else the first plausible hit anywhere.
WITH {boxes},
hits AS (
  SELECT id, rr, lower(text) AS low,
    coalesce(nullif(regexp_extract(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}'), ''),
             nullif(regexp_extract(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''),
             nullif(regexp_extract(text, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), ''),
             nullif(regexp_extract(text, '[0-9]{1,2}\s+\w+\s+[0-9]{4}'), ''),
             nullif(regexp_extract(text, '[0-9]{2}/[0-9]{2}/[0-9]{2}'), ''),
             nullif(regexp_extract(text, '[0-9]{2}-[0-9]{2}-[0-9]{2}'), '')) AS hit,
    nullif(regexp_extract(text, '[0-9]{2}/[0-9]{2}/[0-9]{2}'), '') AS yy1,
    nullif(regexp_extract(text, '[0-9]{2}-[0-9]{2}-[0-9]{2}'), '') AS yy2,
    coalesce(nullif(regexp_extract(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}'), ''),
             nullif(regexp_extract(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''),
             nullif(regexp_extract(text, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), ''),
             nullif(regexp_extract(text, '[0-9]{1,2}\s+\w+\s+[0-9]{4}'), '')) AS full_hit
  FROM boxes),
plaus AS (
  SELECT *,
    coalesce(full_hit,
      CASE WHEN (CAST(split_part(yy1, '/', 1) AS INTEGER) BETWEEN 1 AND 31 AND CAST(split_part(yy1, '/', 2) AS INTEGER) BETWEEN 1 AND 12)
             OR (CAST(split_part(yy1, '/', 2) AS INTEGER) BETWEEN 1 AND 31 AND CAST(split_part(yy1, '/', 1) AS INTEGER) BETWEEN 1 AND 12)
           THEN yy1 END,
      CASE WHEN (CAST(split_part(yy2, '-', 1) AS INTEGER) BETWEEN 1 AND 31 AND CAST(split_part(yy2, '-', 2) AS INTEGER) BETWEEN 1 AND 12)
             OR (CAST(split_part(yy2, '-', 2) AS INTEGER) BETWEEN 1 AND 31 AND CAST(split_part(yy2, '-', 1) AS INTEGER) BETWEEN 1 AND 12)
           THEN yy2 END) AS plausible,
    first_value(hit IGNORE NULLS) OVER (PARTITION BY id ORDER BY rr ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
  FROM hits)
SELECT id,
  coalesce(arg_min(ahead, rr) FILTER (WHERE contains(low, 'date') AND ahead IS NOT NULL),
           arg_min(plausible, rr) FILTER (WHERE plausible IS NOT NULL)) AS "date"
FROM plaus GROUP BY id
