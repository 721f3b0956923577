-- Current sources of each silver table against those recorded at its last build.
WITH s AS (
    SELECT file_name, md5, regexp_extract(file_name, '([^/]+)$', 1) AS b FROM source_files
), cur AS (
    SELECT t.table_name, s.file_name AS source_file, s.md5 AS current_md5
    FROM s JOIN (VALUES
        ('dim_municipalities', 'census_2010_pop.json'), ('dim_municipalities', 'census_2022_pop.json'),
        ('fact_population', 'census_2010_pop.json'), ('fact_population', 'census_2022_pop.json'),
        ('fact_sanitation', 'census_2010_sanitation.json'), ('fact_sanitation', 'census_2022_sanitation.json'),
        ('fact_literacy', 'census_2010_literacy.json'), ('fact_literacy', 'census_2022_literacy.json'),
        ('fact_income', 'census_2010_income.json'), ('fact_income', 'census_2022_income.json'),
        ('fact_sanctions', 'ceis_compliance.json'), ('fact_sanctions', 'cnep_compliance.json'),
        ('fact_sanctions', 'ceaf_compliance.json'), ('fact_sanctions', 'cepim_compliance.json')
    ) AS t(table_name, b) ON s.b = t.b
    UNION ALL
    SELECT 'fact_federal_transfers', file_name, md5 FROM s WHERE regexp_matches(b, '^federal_transfers_[0-9]{4}_[0-9]{2}\.json$')
), rec AS (
    SELECT DISTINCT table_name, source_file, md5 AS recorded_md5 FROM build_manifest
)
SELECT coalesce(cur.table_name, rec.table_name) AS table_name,
       coalesce(cur.source_file, rec.source_file) AS source_file,
       cur.current_md5, rec.recorded_md5,
       CASE WHEN rec.recorded_md5 IS NULL THEN 'new'
            WHEN cur.current_md5 IS NULL THEN 'removed'
            WHEN cur.current_md5 = rec.recorded_md5 THEN 'unchanged'
            ELSE 'modified' END AS change
FROM cur FULL OUTER JOIN rec ON cur.table_name = rec.table_name AND cur.source_file = rec.source_file
