-- Distinct sanctions in force on 2015-12-31 per state and registry.
WITH s AS (
/*sanction_columns*/
)
SELECT state_code, registry_type, CAST(count(DISTINCT sanction_id) AS BIGINT) AS active FROM s
WHERE state_code IS NOT NULL AND sanction_start_date <= DATE '2015-12-31'
  AND (sanction_end_date IS NULL OR sanction_end_date >= DATE '2015-12-31')
GROUP BY state_code, registry_type
