-- Yearly transfers per municipality per inhabitant of the later census.
WITH f AS (/*fact_federal_transfers*/), p AS (/*fact_population*/),
t AS (SELECT municipality_code, year, sum(transfer_amount) AS total_amount FROM f WHERE municipality_code IS NOT NULL GROUP BY ALL)
SELECT t.municipality_code, t.year, t.total_amount, p.total_population AS population_2022,
       CASE WHEN p.total_population > 0 THEN t.total_amount / p.total_population END AS amount_per_capita
FROM t LEFT JOIN p ON p.municipality_code = t.municipality_code AND p.year = 2022
