-- Registry by state matrix of distinct sanctions, one column per state code of the test geography.
WITH s AS (
/*sanction_columns*/
)
SELECT registry_type,
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '11') AS BIGINT) AS "11",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '12') AS BIGINT) AS "12",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '13') AS BIGINT) AS "13",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '14') AS BIGINT) AS "14",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '15') AS BIGINT) AS "15",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '16') AS BIGINT) AS "16",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '17') AS BIGINT) AS "17",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '21') AS BIGINT) AS "21",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '22') AS BIGINT) AS "22",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '23') AS BIGINT) AS "23",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '24') AS BIGINT) AS "24",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '25') AS BIGINT) AS "25",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '26') AS BIGINT) AS "26",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '27') AS BIGINT) AS "27",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '28') AS BIGINT) AS "28",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '29') AS BIGINT) AS "29",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '31') AS BIGINT) AS "31",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '32') AS BIGINT) AS "32",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '33') AS BIGINT) AS "33",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '34') AS BIGINT) AS "34",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '41') AS BIGINT) AS "41",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '42') AS BIGINT) AS "42",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '43') AS BIGINT) AS "43",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '51') AS BIGINT) AS "51",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '52') AS BIGINT) AS "52",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '53') AS BIGINT) AS "53",
       CAST(count(DISTINCT sanction_id) FILTER (WHERE state_code = '54') AS BIGINT) AS "54"
FROM s WHERE state_code IS NOT NULL GROUP BY registry_type
