-- Masked ids of persons or companies found in two or more registries.
WITH s AS (
/*sanction_columns*/
)
SELECT cpf_cnpj, list_sort(list(DISTINCT registry_type)) AS registries, CAST(count(*) AS BIGINT) AS sanctions
FROM s WHERE entity_type IN ('PF', 'PJ') GROUP BY cpf_cnpj HAVING count(DISTINCT registry_type) >= 2
