-- Income fact: first parseable row per municipality and census year.
WITH r AS (
    SELECT pos,
           CAST(regexp_extract(file_name, 'census_([0-9]{4})_', 1) AS BIGINT) AS year,
           split_part(regexp_replace(d1c, '^\s+|\s+$', '', 'g'), '.', 1) AS c,
           regexp_replace(replace(replace(v, ',', '.'), ' ', ''), '^\s+|\s+$', '', 'g') AS s
    FROM census_rows
    WHERE file_name IN ('census_2010_income.json', 'census_2022_income.json') AND pos > 0
), p AS (
    SELECT year, pos,
           CASE WHEN regexp_matches(c, '^[0-9]{7}$') AND substr(c, 1, 2) IN (SELECT state_code FROM geo_states) THEN c END
               AS municipality_code,
           CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS value
    FROM r
), k AS (
    SELECT municipality_code, year, arg_min(value, pos) AS value
    FROM p WHERE municipality_code IS NOT NULL AND value IS NOT NULL
    GROUP BY municipality_code, year
)
SELECT municipality_code, year, value AS avg_income, CAST(NULL AS DOUBLE) AS median_income, CAST(NULL AS BIGINT) AS population_with_income FROM k
