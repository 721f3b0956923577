-- Per file: records, distinct record texts and repeats.
SELECT file_name,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT record) AS BIGINT) AS distinct_records,
       CAST(count(*) - count(DISTINCT record) AS BIGINT) AS repeats
FROM transfer_records GROUP BY file_name
