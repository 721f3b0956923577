-- Population fact: first parseable row per municipality and census year (year from the file name).
WITH r AS (
    SELECT pos,
           CAST(regexp_extract(file_name, 'census_([0-9]{4})_', 1) AS BIGINT) AS year,
           split_part(regexp_replace(d1c, '^\s+|\s+$', '', 'g'), '.', 1) AS c,
           regexp_replace(replace(replace(v, ',', ''), ' ', ''), '^\s+|\s+$', '', 'g') AS s
    FROM census_rows
    WHERE file_name IN ('census_2010_pop.json', 'census_2022_pop.json') AND pos > 0
), p AS (
    SELECT year, pos,
           CASE WHEN regexp_matches(c, '^[0-9]{7}$') AND substr(c, 1, 2) IN (SELECT state_code FROM geo_states) THEN c END
               AS municipality_code,
           CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(s AS DOUBLE))
                THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT) END AS total_population
    FROM r
)
SELECT municipality_code, year, arg_min(total_population, pos) AS total_population,
       CAST(NULL AS BIGINT) AS urban_population, CAST(NULL AS BIGINT) AS rural_population
FROM p
WHERE municipality_code IS NOT NULL AND total_population IS NOT NULL
GROUP BY municipality_code, year
