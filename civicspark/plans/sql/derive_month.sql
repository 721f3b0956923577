-- Month of every transfer element from its own date-like fields, tried in order.
WITH t AS (
    SELECT file_name, pos,
           nullif(json_extract_string(record, '$.dataRecebimento'), '') AS t0,
           nullif(json_extract_string(record, '$.data'), '') AS t1,
           nullif(json_extract_string(record, '$.mesReferencia'), '') AS t2,
           nullif(json_extract_string(record, '$.mesAno'), '') AS t3
    FROM transfer_records
)
SELECT file_name, pos, CAST(coalesce(coalesce(month(CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t0, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END), CASE WHEN regexp_matches(t0, '^[0-9]{1,2}/[0-9]{4}') THEN CAST(regexp_extract(t0, '^([0-9]{1,2})/[0-9]{4}', 1) AS BIGINT) END), coalesce(month(CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END), CASE WHEN regexp_matches(t1, '^[0-9]{1,2}/[0-9]{4}') THEN CAST(regexp_extract(t1, '^([0-9]{1,2})/[0-9]{4}', 1) AS BIGINT) END), coalesce(month(CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END), CASE WHEN regexp_matches(t2, '^[0-9]{1,2}/[0-9]{4}') THEN CAST(regexp_extract(t2, '^([0-9]{1,2})/[0-9]{4}', 1) AS BIGINT) END), coalesce(month(CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END), CASE WHEN regexp_matches(t3, '^[0-9]{1,2}/[0-9]{4}') THEN CAST(regexp_extract(t3, '^([0-9]{1,2})/[0-9]{4}', 1) AS BIGINT) END)) AS BIGINT) AS month FROM t
