-- The ten municipalities whose population grew most between the censuses.
WITH m AS (/*municipality_socioeconomic*/)
SELECT CAST(row_number() OVER (ORDER BY population_change_pct DESC, municipality_code) AS INTEGER) AS rank,
       municipality_code, municipality_name, state_code, population_change_pct
FROM m WHERE population_change_pct IS NOT NULL
ORDER BY population_change_pct DESC, municipality_code LIMIT 10
