-- Monthly transfer elements left out of the fact table, with the reason.
WITH resolved AS (
/*resolved_transfer_fields*/
), r AS (
    SELECT *, CASE WHEN transfer_amount IS NULL THEN NULL
                   ELSE row_number() OVER (PARTITION BY year, month, transfer_type, transfer_amount ORDER BY file_name, pos) END AS rn
    FROM resolved
)
SELECT file_name, pos, CASE WHEN transfer_amount IS NULL THEN 'no_amount' ELSE 'duplicate_key' END AS reason
FROM r WHERE transfer_amount IS NULL OR rn > 1
