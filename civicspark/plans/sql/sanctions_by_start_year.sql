-- Sanctions per registry and start year.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type, CAST(year(sanction_start_date) AS INTEGER) AS start_year, CAST(count(*) AS BIGINT) AS sanctions,
       CAST(count_if(entity_type = 'PF') AS BIGINT) AS pf, CAST(count_if(entity_type = 'PJ') AS BIGINT) AS pj
FROM s WHERE sanction_start_date IS NOT NULL GROUP BY 1, 2
