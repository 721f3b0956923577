-- Seven-digit municipality code with a known state prefix for every census row.
SELECT file_name, pos,
       CASE WHEN regexp_matches(c, '^[0-9]{7}$') AND substr(c, 1, 2) IN (SELECT state_code FROM geo_states) THEN c END
           AS municipality_code
FROM (SELECT file_name, pos, split_part(regexp_replace(d1c, '^\s+|\s+$', '', 'g'), '.', 1) AS c FROM census_rows)
