-- Per municipality: both censuses side by side with their changes.
WITH dim AS (/*dim_municipalities*/),
pop AS (/*fact_population*/),
lit AS (/*fact_literacy*/),
inc AS (/*fact_income*/),
hh AS (/*fact_sanitation*/),
m AS (
    SELECT d.*,
           (SELECT total_population FROM pop WHERE pop.municipality_code = d.municipality_code AND year = 2010) AS population_2010,
           (SELECT total_population FROM pop WHERE pop.municipality_code = d.municipality_code AND year = 2022) AS population_2022,
           (SELECT literacy_rate FROM lit WHERE lit.municipality_code = d.municipality_code AND year = 2010) AS literacy_rate_2010,
           (SELECT literacy_rate FROM lit WHERE lit.municipality_code = d.municipality_code AND year = 2022) AS literacy_rate_2022,
           (SELECT avg_income FROM inc WHERE inc.municipality_code = d.municipality_code AND year = 2010) AS avg_income_2010,
           (SELECT avg_income FROM inc WHERE inc.municipality_code = d.municipality_code AND year = 2022) AS avg_income_2022,
           (SELECT total_households FROM hh WHERE hh.municipality_code = d.municipality_code AND year = 2010) AS households_2010,
           (SELECT total_households FROM hh WHERE hh.municipality_code = d.municipality_code AND year = 2022) AS households_2022
    FROM dim d
)
SELECT municipality_code, municipality_name, state_code, state_name, region_code, region_name,
       population_2010, population_2022, CASE WHEN population_2010 <> 0 THEN round_even(((population_2022 - population_2010) / population_2010 * 100) * 100, 0) / 100 END AS population_change_pct,
       literacy_rate_2010, literacy_rate_2022, round_even((literacy_rate_2022 - literacy_rate_2010) * 100, 0) / 100 AS literacy_change_pp,
       avg_income_2010, avg_income_2022, CASE WHEN avg_income_2010 <> 0 THEN round_even(((avg_income_2022 - avg_income_2010) / avg_income_2010 * 100) * 100, 0) / 100 END AS income_change_pct,
       households_2010, households_2022, CASE WHEN households_2010 <> 0 THEN round_even(((households_2022 - households_2010) / households_2010 * 100) * 100, 0) / 100 END AS households_change_pct
FROM m
