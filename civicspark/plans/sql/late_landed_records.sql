-- Per file: first and last landing time and the records landed more than a week after the first.
WITH f AS (
    SELECT file_name, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM transfer_records GROUP BY file_name
)
SELECT f.file_name, f.first_landed, f.last_landed,
       CAST(count_if(t.landed_at > f.first_landed + INTERVAL 604800 SECOND) AS BIGINT) AS late_records
FROM transfer_records t JOIN f ON t.file_name = f.file_name
GROUP BY f.file_name, f.first_landed, f.last_landed
