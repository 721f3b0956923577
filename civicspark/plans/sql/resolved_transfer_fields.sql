-- Resolved amount, type, agency and municipality of every element of a monthly transfer file.
-- Truthy means present and not null, '', 0, false, {} or [].
WITH m AS (
    SELECT file_name, pos, record,
           CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 1) AS BIGINT) AS year,
           CAST(regexp_extract(file_name, 'federal_transfers_([0-9]{4})_([0-9]{2})\.json$', 2) AS BIGINT) AS month
    FROM transfer_records
    WHERE regexp_matches(file_name, 'federal_transfers_[0-9]{4}_[0-9]{2}\.json$')
), f AS (
    SELECT file_name, pos, year, month,
           json_extract_string(record, '$.orgaoSuperior.nome') AS s_superior_nome,
           json_extract_string(record, '$.unidadeGestora.nome') AS s_unit_nome,
           json_type(record, '$.valor') AS t_valor, json_extract_string(record, '$.valor') AS s_valor, json_extract(record, '$.valor') AS j_valor,
           json_type(record, '$.valorRecebido') AS t_valorRecebido, json_extract_string(record, '$.valorRecebido') AS s_valorRecebido, json_extract(record, '$.valorRecebido') AS j_valorRecebido,
           json_type(record, '$.valorTotal') AS t_valorTotal, json_extract_string(record, '$.valorTotal') AS s_valorTotal, json_extract(record, '$.valorTotal') AS j_valorTotal,
           json_type(record, '$.tipoTransferencia') AS t_tipoTransferencia, json_extract_string(record, '$.tipoTransferencia') AS s_tipoTransferencia, json_extract(record, '$.tipoTransferencia') AS j_tipoTransferencia,
           json_type(record, '$.tipo') AS t_tipo, json_extract_string(record, '$.tipo') AS s_tipo, json_extract(record, '$.tipo') AS j_tipo,
           json_type(record, '$.descricao') AS t_descricao, json_extract_string(record, '$.descricao') AS s_descricao, json_extract(record, '$.descricao') AS j_descricao,
           json_type(record, '$.orgaoSuperior') AS t_orgaoSuperior, json_extract_string(record, '$.orgaoSuperior') AS s_orgaoSuperior, json_extract(record, '$.orgaoSuperior') AS j_orgaoSuperior,
           json_type(record, '$.unidadeGestora') AS t_unidadeGestora, json_extract_string(record, '$.unidadeGestora') AS s_unidadeGestora, json_extract(record, '$.unidadeGestora') AS j_unidadeGestora,
           json_type(record, '$.municipio') AS t_municipio, json_extract_string(record, '$.municipio') AS s_municipio, json_extract(record, '$.municipio') AS j_municipio,
           json_type(record, '$.municipio.codigoIBGE') AS t_ibge, json_extract_string(record, '$.municipio.codigoIBGE') AS s_ibge, json_extract(record, '$.municipio.codigoIBGE') AS j_ibge,
           json_type(record, '$.municipio.codigo') AS t_codigo, json_extract_string(record, '$.municipio.codigo') AS s_codigo, json_extract(record, '$.municipio.codigo') AS j_codigo
    FROM m
), g AS (
    SELECT *,
           coalesce(CASE t_valor WHEN 'VARCHAR' THEN s_valor <> '' WHEN 'BIGINT' THEN CAST(s_valor AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_valor AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_valor AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_valor = 'true' WHEN 'OBJECT' THEN CAST(j_valor AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_valor) > 0 ELSE false END, false) AS ok_valor,
           coalesce(CASE t_valorRecebido WHEN 'VARCHAR' THEN s_valorRecebido <> '' WHEN 'BIGINT' THEN CAST(s_valorRecebido AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_valorRecebido AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_valorRecebido AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_valorRecebido = 'true' WHEN 'OBJECT' THEN CAST(j_valorRecebido AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_valorRecebido) > 0 ELSE false END, false) AS ok_valorRecebido,
           coalesce(CASE t_valorTotal WHEN 'VARCHAR' THEN s_valorTotal <> '' WHEN 'BIGINT' THEN CAST(s_valorTotal AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_valorTotal AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_valorTotal AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_valorTotal = 'true' WHEN 'OBJECT' THEN CAST(j_valorTotal AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_valorTotal) > 0 ELSE false END, false) AS ok_valorTotal,
           coalesce(CASE t_tipoTransferencia WHEN 'VARCHAR' THEN s_tipoTransferencia <> '' WHEN 'BIGINT' THEN CAST(s_tipoTransferencia AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_tipoTransferencia AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_tipoTransferencia AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_tipoTransferencia = 'true' WHEN 'OBJECT' THEN CAST(j_tipoTransferencia AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_tipoTransferencia) > 0 ELSE false END, false) AS ok_tipoTransferencia,
           coalesce(CASE t_tipo WHEN 'VARCHAR' THEN s_tipo <> '' WHEN 'BIGINT' THEN CAST(s_tipo AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_tipo AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_tipo AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_tipo = 'true' WHEN 'OBJECT' THEN CAST(j_tipo AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_tipo) > 0 ELSE false END, false) AS ok_tipo,
           coalesce(CASE t_descricao WHEN 'VARCHAR' THEN s_descricao <> '' WHEN 'BIGINT' THEN CAST(s_descricao AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_descricao AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_descricao AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_descricao = 'true' WHEN 'OBJECT' THEN CAST(j_descricao AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_descricao) > 0 ELSE false END, false) AS ok_descricao,
           coalesce(CASE t_orgaoSuperior WHEN 'VARCHAR' THEN s_orgaoSuperior <> '' WHEN 'BIGINT' THEN CAST(s_orgaoSuperior AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_orgaoSuperior AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_orgaoSuperior AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_orgaoSuperior = 'true' WHEN 'OBJECT' THEN CAST(j_orgaoSuperior AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_orgaoSuperior) > 0 ELSE false END, false) AS ok_orgaoSuperior,
           coalesce(CASE t_unidadeGestora WHEN 'VARCHAR' THEN s_unidadeGestora <> '' WHEN 'BIGINT' THEN CAST(s_unidadeGestora AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_unidadeGestora AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_unidadeGestora AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_unidadeGestora = 'true' WHEN 'OBJECT' THEN CAST(j_unidadeGestora AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_unidadeGestora) > 0 ELSE false END, false) AS ok_unidadeGestora,
           coalesce(CASE t_municipio WHEN 'VARCHAR' THEN s_municipio <> '' WHEN 'BIGINT' THEN CAST(s_municipio AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_municipio AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_municipio AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_municipio = 'true' WHEN 'OBJECT' THEN CAST(j_municipio AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_municipio) > 0 ELSE false END, false) AS ok_municipio,
           coalesce(CASE t_ibge WHEN 'VARCHAR' THEN s_ibge <> '' WHEN 'BIGINT' THEN CAST(s_ibge AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_ibge AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_ibge AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_ibge = 'true' WHEN 'OBJECT' THEN CAST(j_ibge AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_ibge) > 0 ELSE false END, false) AS ok_ibge,
           coalesce(CASE t_codigo WHEN 'VARCHAR' THEN s_codigo <> '' WHEN 'BIGINT' THEN CAST(s_codigo AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST(s_codigo AS DOUBLE) <> 0 WHEN 'DOUBLE' THEN CAST(s_codigo AS DOUBLE) <> 0 WHEN 'BOOLEAN' THEN s_codigo = 'true' WHEN 'OBJECT' THEN CAST(j_codigo AS VARCHAR) <> '{}' WHEN 'ARRAY' THEN json_array_length(j_codigo) > 0 ELSE false END, false) AS ok_codigo
    FROM f
), r AS (
    SELECT file_name, pos, year, month,
           CASE WHEN ok_valor THEN t_valor WHEN ok_valorRecebido THEN t_valorRecebido ELSE t_valorTotal END AS amount_type,
           CASE WHEN ok_valor THEN s_valor WHEN ok_valorRecebido THEN s_valorRecebido ELSE s_valorTotal END AS amount_text,
           coalesce(CASE WHEN ok_tipoTransferencia THEN s_tipoTransferencia WHEN ok_tipo THEN s_tipo
                         WHEN ok_descricao THEN s_descricao END, 'FEDERAL_TRANSFER') AS transfer_type,
           CASE WHEN t_orgaoSuperior = 'OBJECT' THEN s_superior_nome
                WHEN t_unidadeGestora = 'OBJECT' THEN CASE WHEN ok_orgaoSuperior THEN s_orgaoSuperior ELSE s_unit_nome END
                WHEN ok_unidadeGestora THEN s_unidadeGestora
                ELSE 'UNKNOWN' END AS source_agency,
           CASE WHEN t_municipio = 'OBJECT'
                THEN split_part(regexp_replace(CASE WHEN ok_ibge THEN s_ibge WHEN ok_codigo THEN s_codigo END, '^\s+|\s+$', '', 'g'), '.', 1)
           END AS c
    FROM g
), d AS (
    SELECT *, regexp_replace(replace(replace(amount_text, ',', '.'), ' ', ''), '^\s+|\s+$', '', 'g') AS amount_clean FROM r
)
SELECT file_name, pos, year, month,
       CASE WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(amount_text AS DOUBLE)
            WHEN amount_type = 'VARCHAR' AND regexp_matches(amount_clean, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(amount_clean AS DOUBLE))
            THEN TRY_CAST(amount_clean AS DOUBLE) END AS transfer_amount,
       transfer_type, source_agency,
       CASE WHEN regexp_matches(c, '^[0-9]{7}$') AND substr(c, 1, 2) IN (SELECT state_code FROM geo_states) THEN c END
           AS municipality_code
FROM d
