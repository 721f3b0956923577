-- Person (PF), company (PJ) or UNKNOWN per sanctions element.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type AS registry, pos, entity_type FROM s
