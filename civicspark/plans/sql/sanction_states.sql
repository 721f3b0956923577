-- State code per sanctions element.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type AS registry, pos, state_code FROM s
