-- Transfers fact: resolved monthly elements with an amount, the first per (year, month, type, amount)
-- by file name and position.
WITH resolved AS (
/*resolved_transfer_fields*/
)
SELECT municipality_code, year, month, transfer_amount, transfer_type, source_agency
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, transfer_type, transfer_amount ORDER BY file_name, pos) AS rn
    FROM resolved WHERE transfer_amount IS NOT NULL
)
WHERE rn = 1
