-- Harmonized columns of every sanctions registry element, keyed by (registry, pos).
WITH p AS (
    SELECT registry, pos, record,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.sancionado') WHEN registry = 'CNEP' THEN json_extract(record, '$.sancionado') WHEN registry = 'CEAF' THEN json_extract(record, '$.nome') WHEN registry = 'CEPIM' THEN json_extract(record, '$.convenente') END AS j_entity,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.cpfCnpjSancionado') WHEN registry = 'CNEP' THEN json_extract(record, '$.cpfCnpjSancionado') WHEN registry = 'CEAF' THEN json_extract(record, '$.cpf') WHEN registry = 'CEPIM' THEN json_extract(record, '$.cnpjEntidade') END AS j_tax,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.tipoSancao') WHEN registry = 'CNEP' THEN json_extract(record, '$.tipoSancao') WHEN registry = 'CEAF' THEN json_extract(record, '$.tipoPunicao') WHEN registry = 'CEPIM' THEN json_extract(record, '$.motivoImpedimento') END AS j_stype,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.dataInicioSancao') WHEN registry = 'CNEP' THEN json_extract(record, '$.dataInicioSancao') WHEN registry = 'CEAF' THEN json_extract(record, '$.dataPublicacao') WHEN registry = 'CEPIM' THEN json_extract(record, '$.dataReferencia') END AS j_start,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.dataFimSancao') WHEN registry = 'CNEP' THEN json_extract(record, '$.dataFimSancao') WHEN registry = 'CEAF' THEN json_extract(record, '$.dataFimPunicao') END AS j_end_,
           CASE WHEN registry = 'CEIS' THEN json_extract(record, '$.orgaoSancionador') WHEN registry = 'CNEP' THEN json_extract(record, '$.orgaoSancionador') WHEN registry = 'CEAF' THEN json_extract(record, '$.orgao') WHEN registry = 'CEPIM' THEN json_extract(record, '$.orgaoConcedente') END AS j_agency,
           coalesce(nullif(json_extract_string(record, '$.ufSancionado'), ''), nullif(json_extract_string(record, '$.uf'), '')) AS uf_text
    FROM sanction_records
), t AS (
    SELECT *, json_extract_string(j_tax, '$') AS tax, regexp_replace(json_extract_string(j_tax, '$'), '[^0-9]', '', 'g') AS d
    FROM p
), m AS (
    SELECT *,
           CASE WHEN tax IS NULL OR tax = '' THEN NULL
                WHEN length(d) = 11 THEN '***.***' || substr(d, 7, 3) || '-' || substr(d, 10, 2)
                WHEN length(d) = 14 THEN '**.***.***/' || substr(d, 9, 4) || '-' || substr(d, 13, 2)
                WHEN length(d) > 4 THEN repeat('*', length(d) - 4) || right(d, 4)
                ELSE d END AS cpf_cnpj,
           upper(regexp_replace(uf_text, '^\s+|\s+$', '', 'g')) AS uf_clean
    FROM t
)
SELECT CASE WHEN tax IS NOT NULL AND tax <> ''
            THEN registry || '_' || printf('%07d', CAST('0x' || substr(md5(coalesce(cpf_cnpj, '')), 1, 15) AS BIGINT) % 10000000)
                 || '_' || printf('%05d', pos)
            ELSE registry || '_' || printf('%08d', pos) END AS sanction_id,
       registry AS registry_type,
       substr(nullif(CASE WHEN json_type(j_entity) = 'OBJECT' THEN coalesce(nullif(json_extract_string(j_entity, '$.nome'), ''), nullif(json_extract_string(j_entity, '$.razaoSocial'), ''), CAST(j_entity AS VARCHAR)) ELSE json_extract_string(j_entity, '$') END, ''), 1, 500) AS sanctioned_entity,
       CASE length(d) WHEN 11 THEN 'PF' WHEN 14 THEN 'PJ' ELSE 'UNKNOWN' END AS entity_type,
       cpf_cnpj,
       substr(nullif(CASE WHEN json_type(j_stype) = 'OBJECT' THEN coalesce(nullif(json_extract_string(j_stype, '$.descricao'), ''), nullif(json_extract_string(j_stype, '$.nome'), ''), CAST(j_stype AS VARCHAR)) ELSE json_extract_string(j_stype, '$') END, ''), 1, 200) AS sanction_type,
       CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(j_start, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END AS sanction_start_date,
       CASE WHEN NOT starts_with(CASE WHEN regexp_matches(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '0000') THEN CAST(try_strptime(CASE WHEN regexp_matches(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$') THEN regexp_replace(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])(\.[0-9]{1,6})?)?$', '\1-\2-\3') WHEN regexp_matches(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$') THEN regexp_replace(regexp_replace(json_extract_string(j_end_, '$'), '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01]))?$', '\3-\2-\1') END, '%Y-%m-%d') AS DATE) END AS sanction_end_date,
       substr(nullif(CASE WHEN json_type(j_agency) = 'OBJECT' THEN coalesce(nullif(json_extract_string(j_agency, '$.nome'), ''), nullif(json_extract_string(j_agency, '$.sigla'), ''), CAST(j_agency AS VARCHAR)) ELSE json_extract_string(j_agency, '$') END, ''), 1, 200) AS sanctioning_agency,
       coalesce((SELECT g.state_code FROM geo_states g WHERE upper(trim(g.uf)) = m.uf_clean),
                (SELECT g.state_code FROM geo_states g WHERE g.state_code = m.uf_clean)) AS state_code,
       CAST(NULL AS VARCHAR) AS municipality_code,
       pos
FROM m
