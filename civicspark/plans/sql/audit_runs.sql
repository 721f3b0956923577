-- Past runs totalled by trimmed, upper-cased status.
SELECT upper(trim(status)) AS status,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(DISTINCT dataset_name) AS BIGINT) AS datasets,
       CAST(coalesce(sum(records_in), 0) AS BIGINT) AS records_in,
       CAST(sum(records_out) AS BIGINT) AS records_out
FROM run_log GROUP BY 1
