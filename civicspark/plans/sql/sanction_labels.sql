-- Entity, sanction type and agency labels per sanctions element.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type AS registry, pos, sanctioned_entity, sanction_type, sanctioning_agency FROM s
