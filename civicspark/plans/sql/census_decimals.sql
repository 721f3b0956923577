-- Decimal parse of every census value with comma as decimal mark.
SELECT file_name, pos,
       CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(s AS DOUBLE))
            THEN TRY_CAST(s AS DOUBLE) END AS value_dec
FROM (SELECT file_name, pos, regexp_replace(replace(replace(v, ',', '.'), ' ', ''), '^\s+|\s+$', '', 'g') AS s FROM census_rows)
