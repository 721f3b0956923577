-- Per state: municipalities, population and its change, mean income, sanctions and the rate per 100,000.
WITH dim AS (/*dim_municipalities*/),
pop AS (/*fact_population*/),
inc AS (/*fact_income*/),
san AS (/*fact_sanctions*/),
st AS (
    SELECT state_code, state_name, region_code, region_name, CAST(count(*) AS BIGINT) AS municipality_count
    FROM dim GROUP BY ALL
), p AS (
    SELECT d.state_code,
           sum(CASE WHEN pop.year = 2010 THEN pop.total_population END) AS p10,
           sum(CASE WHEN pop.year = 2022 THEN pop.total_population END) AS p22
    FROM pop JOIN dim d USING (municipality_code) GROUP BY d.state_code
), i AS (
    SELECT d.state_code, (((CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(inc.avg_income) * 1000000)) + CASE WHEN 2 * (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(inc.avg_income) * 1000000)) > (count(inc.avg_income) * 1000000) THEN 1 WHEN 2 * (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) % (count(inc.avg_income) * 1000000)) = (count(inc.avg_income) * 1000000) THEN (CAST(sum(CAST(inc.avg_income AS DECIMAL(38,8))) * 100000000 AS HUGEINT) // (count(inc.avg_income) * 1000000)) % 2 ELSE 0 END) / 100.0) AS inc22
    FROM inc JOIN dim d USING (municipality_code) WHERE inc.year = 2022 GROUP BY d.state_code
), s AS (
    SELECT state_code, count(DISTINCT sanction_id) AS n, count_if(entity_type = 'PF') AS pf, count_if(entity_type = 'PJ') AS pj
    FROM san WHERE state_code IS NOT NULL GROUP BY state_code
)
SELECT st.state_code, st.state_name, st.region_code, st.region_name, st.municipality_count,
       CAST(p.p10 AS BIGINT) AS total_population_2010, CAST(p.p22 AS BIGINT) AS total_population_2022,
       CASE WHEN p.p10 <> 0 THEN round_even(((p.p22 - p.p10) / p.p10 * 100) * 100, 0) / 100 END AS population_change_pct,
       i.inc22 AS avg_income_2022,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_sanctions, CAST(coalesce(s.pf, 0) AS BIGINT) AS sanctions_pf,
       CAST(coalesce(s.pj, 0) AS BIGINT) AS sanctions_pj,
       CASE WHEN s.n > 0 AND p.p22 > 0 THEN round_even((s.n / p.p22 * 100000) * 100, 0) / 100 END AS sanctions_per_100k
FROM st LEFT JOIN p USING (state_code) LEFT JOIN i USING (state_code) LEFT JOIN s USING (state_code)
