-- Monthly transfer files with their period and element count.
SELECT file_name,
       CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 1) AS BIGINT) AS year,
       CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 2) AS BIGINT) AS month,
       CAST(count(*) AS BIGINT) AS records
FROM transfer_records
WHERE regexp_matches(file_name, 'federal_transfers_[0-9]{4}_[0-9]{2}\.json$')
GROUP BY ALL
