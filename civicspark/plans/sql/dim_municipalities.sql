-- Municipality dimension: every valid code of the population files, named by its first row.
WITH r AS (
    SELECT CAST(regexp_extract(file_name, 'census_([0-9]{4})_', 1) AS BIGINT) AS year, pos, d1n,
           split_part(regexp_replace(d1c, '^\s+|\s+$', '', 'g'), '.', 1) AS c
    FROM census_rows
    WHERE file_name IN ('census_2010_pop.json', 'census_2022_pop.json') AND pos > 0
), v AS (
    SELECT c AS municipality_code, d1n, row_number() OVER (PARTITION BY c ORDER BY year, pos) AS rn
    FROM r
    WHERE regexp_matches(c, '^[0-9]{7}$') AND substr(c, 1, 2) IN (SELECT state_code FROM geo_states)
)
SELECT v.municipality_code,
       CASE WHEN v.d1n IS NULL OR v.d1n = '' THEN 'Municipality ' || v.municipality_code ELSE v.d1n END AS municipality_name,
       g.state_code, g.state_name, g.region_code, g.region_name
FROM v JOIN geo_states g ON g.state_code = substr(v.municipality_code, 1, 2)
WHERE v.rn = 1
