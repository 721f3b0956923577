-- Start date per sanctions element.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type AS registry, pos, sanction_start_date AS start_date FROM s
