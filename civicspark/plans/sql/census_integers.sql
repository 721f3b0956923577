-- Integer parse of every census value: commas and spaces deleted, decimal number truncated toward zero.
SELECT file_name, pos,
       CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(s AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT) END AS value_int
FROM (SELECT file_name, pos, regexp_replace(replace(replace(v, ',', ''), ' ', ''), '^\s+|\s+$', '', 'g') AS s FROM census_rows)
