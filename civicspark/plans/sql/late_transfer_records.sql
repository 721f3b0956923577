-- Per monthly file: records, records received in an earlier month than the file's, earliest such receipt.
WITH m AS (
    SELECT file_name,
           CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 1) AS BIGINT) AS year,
           CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 2) AS BIGINT) AS month,
           CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(record, '$.dataRecebimento'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END AS receipt
    FROM transfer_records
    WHERE regexp_matches(file_name, 'federal_transfers_[0-9]{4}_[0-9]{2}\.json$')
), l AS (
    SELECT *, coalesce(year(receipt) * 12 + month(receipt) < year * 12 + month, false) AS late FROM m
)
SELECT file_name, CAST(count(*) AS BIGINT) AS records, CAST(count_if(late) AS BIGINT) AS late,
       min(CASE WHEN late THEN receipt END) AS earliest_receipt
FROM l GROUP BY file_name
