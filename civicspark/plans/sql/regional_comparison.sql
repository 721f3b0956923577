-- Per region: total sanctions, total population and the unweighted mean of state rates.
WITH a AS (/*analysis_compliance*/)
SELECT region_name, CAST(sum(n_sanctions) AS BIGINT) AS total_sanctions, CAST(sum(population) AS BIGINT) AS total_population,
       round_even((avg(sanctions_per_100k)) * 100, 0) / 100 AS mean_sanctions_per_100k
FROM a GROUP BY region_name
