-- Every distinct seven-digit census code with its state and region, 'Unknown' for unconfigured states.
WITH c AS (
    SELECT DISTINCT split_part(regexp_replace(d1c, '^\s+|\s+$', '', 'g'), '.', 1) AS municipality_code FROM census_rows
)
SELECT c.municipality_code, substr(c.municipality_code, 1, 2) AS state_code,
       coalesce(g.state_name, 'Unknown') AS state_name, coalesce(g.region_code, '0') AS region_code,
       coalesce(g.region_name, 'Unknown') AS region_name
FROM c LEFT JOIN geo_states g ON g.state_code = substr(c.municipality_code, 1, 2)
WHERE regexp_matches(c.municipality_code, '^[0-9]{7}$')
