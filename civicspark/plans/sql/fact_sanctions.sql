-- Sanctions fact: one row per registry element with masked tax id, parsed dates and state code.
WITH s AS (
/*sanction_columns*/
)
SELECT sanction_id, registry_type, sanctioned_entity, entity_type, cpf_cnpj, sanction_type, sanction_start_date, sanction_end_date, sanctioning_agency, state_code, municipality_code FROM s
