-- Labels of the labelled dataset per split: '1'/'True' forged, '0'/'False' genuine.
SELECT split,
       CAST(count(*) FILTER (WHERE trim(forged) IN ('0', 'False')) AS BIGINT) AS genuine,
       CAST(count(*) FILTER (WHERE trim(forged) IN ('1', 'True')) AS BIGINT) AS forged
FROM split_manifest GROUP BY split
