-- Per registry: sanctions, person and company rows, company share, agencies and start dates.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type, CAST(count(DISTINCT sanction_id) AS BIGINT) AS total_sanctions,
       CAST(count_if(entity_type = 'PF') AS BIGINT) AS sanctions_pf, CAST(count_if(entity_type = 'PJ') AS BIGINT) AS sanctions_pj,
       CASE WHEN count(DISTINCT sanction_id) > 0
            THEN round_even(count_if(entity_type = 'PJ') / count(DISTINCT sanction_id) * 100 * 100, 0) / 100 ELSE 0.0 END AS pj_ratio_pct,
       CAST(count(DISTINCT sanctioning_agency) AS BIGINT) AS unique_agencies,
       min(sanction_start_date) AS earliest_sanction, max(sanction_start_date) AS latest_sanction
FROM s GROUP BY registry_type
