-- The ten agencies with the largest transfer totals per year.
WITH f AS (/*fact_federal_transfers*/),
t AS (SELECT year, source_agency, sum(transfer_amount) AS total_amount FROM f WHERE source_agency IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC, source_agency) AS INTEGER) AS rank FROM t)
SELECT year, rank, source_agency, total_amount FROM r WHERE rank <= 10
