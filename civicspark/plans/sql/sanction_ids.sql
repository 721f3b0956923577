-- Surrogate id per sanctions element.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type AS registry, pos, sanction_id FROM s
