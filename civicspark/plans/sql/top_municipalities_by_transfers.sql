-- The twenty municipalities named by the most raw monthly transfer records, with their share.
WITH r AS (/*resolved_transfer_fields*/),
c AS (SELECT municipality_code, count(*) AS records FROM r WHERE municipality_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, municipality_code) AS INTEGER) AS rank, municipality_code,
       CAST(records AS BIGINT) AS records, records / (SELECT sum(records) FROM c) AS share
FROM c ORDER BY records DESC, municipality_code LIMIT 20
