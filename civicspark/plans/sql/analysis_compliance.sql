-- Per state: later-census population, mean literacy and income, sanctions by registry, rate, logs, region flags.
WITH dim AS (/*dim_municipalities*/),
pop AS (/*fact_population*/),
lit AS (/*fact_literacy*/),
inc AS (/*fact_income*/),
san AS (/*fact_sanctions*/),
st AS (
    SELECT state_code, state_name, region_code, region_name, CAST(count(*) AS BIGINT) AS n_municipalities
    FROM dim GROUP BY ALL
), p AS (
    SELECT d.state_code, sum(pop.total_population) AS population
    FROM pop JOIN dim d USING (municipality_code) WHERE pop.year = 2022 GROUP BY d.state_code
), l AS (
    SELECT d.state_code, (((CAST(sum(CAST(lit.literacy_rate AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(lit.literacy_rate) * 1000000)) + CASE WHEN 2 * (CAST(sum(CAST(lit.literacy_rate AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(lit.literacy_rate) * 1000000)) > (count(lit.literacy_rate) * 1000000) THEN 1 WHEN 2 * (CAST(sum(CAST(lit.literacy_rate AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(lit.literacy_rate) * 1000000)) = (count(lit.literacy_rate) * 1000000) THEN (CAST(sum(CAST(lit.literacy_rate AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(lit.literacy_rate) * 1000000)) % 2 ELSE 0 END) / 100.0) AS lit
    FROM lit JOIN dim d USING (municipality_code) WHERE lit.year = 2022 GROUP BY d.state_code
), i AS (
    SELECT d.state_code, (((CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(inc.avg_income) * 1000000)) + CASE WHEN 2 * (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(inc.avg_income) * 1000000)) > (count(inc.avg_income) * 1000000) THEN 1 WHEN 2 * (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(inc.avg_income) * 1000000)) = (count(inc.avg_income) * 1000000) THEN (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(inc.avg_income) * 1000000)) % 2 ELSE 0 END) / 100.0) AS inc
    FROM inc JOIN dim d USING (municipality_code) WHERE inc.year = 2022 GROUP BY d.state_code
), s AS (
    SELECT state_code, count(DISTINCT sanction_id) AS n,
           count_if(registry_type = 'CEIS') AS ceis, count_if(registry_type = 'CNEP') AS cnep,
           count_if(registry_type = 'CEAF') AS ceaf, count_if(registry_type = 'CEPIM') AS cepim
    FROM san WHERE state_code IS NOT NULL GROUP BY state_code
), a AS (
    SELECT st.*, CAST(p.population AS BIGINT) AS population, l.lit AS avg_literacy_rate, i.inc AS avg_income,
           CAST(coalesce(s.n, 0) AS BIGINT) AS n_sanctions, CAST(coalesce(s.ceis, 0) AS BIGINT) AS n_sanctions_ceis,
           CAST(coalesce(s.cnep, 0) AS BIGINT) AS n_sanctions_cnep, CAST(coalesce(s.ceaf, 0) AS BIGINT) AS n_sanctions_ceaf,
           CAST(coalesce(s.cepim, 0) AS BIGINT) AS n_sanctions_cepim
    FROM st LEFT JOIN p USING (state_code) LEFT JOIN l USING (state_code) LEFT JOIN i USING (state_code) LEFT JOIN s USING (state_code)
)
SELECT *,
       CASE WHEN population > 0 THEN round_even((n_sanctions / population * 100000) * 10000, 0) / 10000 END AS sanctions_per_100k,
       CASE WHEN population > 0 THEN round_even((ln(population)) * 10000, 0) / 10000 END AS log_population,
       CASE WHEN avg_income > 0 THEN round_even((ln(avg_income)) * 10000, 0) / 10000 END AS log_income
FROM a
