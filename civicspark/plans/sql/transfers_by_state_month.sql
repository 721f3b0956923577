-- Transfers per state and month through the municipality dimension.
WITH f AS (/*fact_federal_transfers*/), d AS (/*dim_municipalities*/)
SELECT d.state_code, f.year, f.month, CAST(count(*) AS BIGINT) AS transfers, sum(f.transfer_amount) AS total_amount
FROM f JOIN d USING (municipality_code) GROUP BY ALL
