-- Rows of rows_in with parsed_date (same formats as parse_date_parts).
s AS (SELECT id, "date", regexp_replace("date", '^\s+|\s+$', '', 'g') AS d, vendor, total_num, __row FROM rows_in),
m AS (
  SELECT id, "date", d, vendor, total_num, __row,
    CASE WHEN regexp_full_match(d, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') OR regexp_full_match(d, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})')
         THEN try_cast(printf('%04d-%02d-%02d', CAST(regexp_extract(d, '^([0-9]{4})', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^[0-9]{4}[-/]([0-9]{1,2})', 1) AS INTEGER),
                              CAST(regexp_extract(d, '([0-9]{1,2})$', 1) AS INTEGER)) AS DATE) END AS f1,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              OR regexp_full_match(d, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN try_cast(printf('%04d-%02d-%02d', CAST(regexp_extract(d, '([0-9]{4})$', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^[0-9]{1,2}[-/.]([0-9]{1,2})', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^([0-9]{1,2})', 1) AS INTEGER)) AS DATE) END AS f2,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
         THEN try_cast(printf('%04d-%02d-%02d', CAST(regexp_extract(d, '([0-9]{4})$', 1) AS INTEGER),
                              CASE lower(regexp_extract(d, ' ([A-Za-z]+) ', 1))
                                WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
                                WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
                                WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7
                                WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9
                                WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11
                                WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END,
                              CAST(regexp_extract(d, '^([0-9]{1,2})', 1) AS INTEGER)) AS DATE) END AS f3,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') OR regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
         THEN try_cast(printf('%04d-%02d-%02d', 2000 + CAST(regexp_extract(d, '([0-9]{2})$', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^[0-9]{1,2}[-/]([0-9]{1,2})', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^([0-9]{1,2})', 1) AS INTEGER)) AS DATE) END AS f4,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_cast(printf('%04d-%02d-%02d', CAST(regexp_extract(d, '([0-9]{4})$', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^([0-9]{1,2})', 1) AS INTEGER),
                              CAST(regexp_extract(d, '^[0-9]{1,2}/([0-9]{1,2})', 1) AS INTEGER)) AS DATE) END AS f5
  FROM s),
dated AS (SELECT id, "date", vendor, total_num, __row, coalesce(f1, f2, f3, f4, f5) AS parsed_date FROM m)
