"""Job-level behaviour on small inputs built in the tests, with odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

from pyspark.sql import functions as F

from civicspark.operators.geography import Geography
from civicspark.plans import landing, lake, transfers
from civicspark.plans.publish import publish
from civicspark.schemas import SILVER
from civicspark.sources.lake import Lake
from civicspark.streaming import transfers as stream_jobs

GEO_ROWS = [("35", "SP", "Sao Paulo", "3", "Sudeste"), ("33", "RJ", "Rio", "3", "Sudeste"), ("11", "RO", "Rondonia", "1", "Norte")]
GEO_SCHEMA = "state_code string, uf string, state_name string, region_code string, region_name string"


def geo(spark):
    return Geography(spark.createDataFrame(GEO_ROWS, GEO_SCHEMA))


def transfer_df(spark, records, file_name="federal_transfers_2014_05.json"):
    rows = [(file_name, i, json.dumps(r), dt.datetime(2014, 6, 1)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, pos bigint, record string, landed_at timestamp_ntz")


def resolved(spark, records):
    return transfers.resolve_fields(transfer_df(spark, records), geo(spark)).orderBy("pos").collect()


def test_amount_rules(spark):
    rows = resolved(spark, [{"valor": 0}, {"valor": "0"}, {"valorTotal": 0}, {"valor": 0, "valorRecebido": 5},
                            {"valor": "x", "valorTotal": 5}, {"valor": "1.234,56"}, {"valor": " 12,5 "}, {}])
    assert [r.transfer_amount for r in rows] == [None, 0.0, 0.0, 5.0, None, None, 12.5, None]


def test_agency_rules(spark):
    rows = resolved(spark, [{"orgaoSuperior": "A"}, {"orgaoSuperior": "A", "unidadeGestora": "B"},
                            {"orgaoSuperior": "A", "unidadeGestora": {"nome": "B"}}, {"orgaoSuperior": {}},
                            {"orgaoSuperior": {"nome": "C"}}, {"unidadeGestora": {"nome": "B"}}, {}])
    assert [r.source_agency for r in rows] == ["UNKNOWN", "B", "A", None, "C", "B", "UNKNOWN"]


def test_type_and_municipality_rules(spark):
    rows = resolved(spark, [{"tipoTransferencia": "", "tipo": "Legal"}, {"descricao": "D"}, {},
                            {"municipio": {"codigoIBGE": "", "codigo": 3550308}}, {"municipio": "3550308"},
                            {"municipio": {"codigoIBGE": "3550308.0"}}, {"municipio": {"codigoIBGE": "9900001"}}])
    assert [r.transfer_type for r in rows][:3] == ["Legal", "D", "FEDERAL_TRANSFER"]
    assert [r.municipality_code for r in rows][3:] == ["3550308", None, "3550308", None]


def test_dedupe_keeps_first_and_quarantine_covers_the_rest(spark):
    recs = [{"valor": 10, "tipo": "T", "municipio": {"codigoIBGE": "3550308"}},
            {"valor": 10, "tipo": "T", "municipio": {"codigoIBGE": "3304557"}},
            {"valor": 10, "tipo": "t"},
            {"tipo": "T"},
            {"valor": 10, "tipo": "T", "municipio": {"codigoIBGE": "3550308"}}]
    df = transfer_df(spark, recs).unionByName(transfer_df(spark, recs[:1], "federal_transfers_2014.json"))
    fact = transfers.fact_federal_transfers(df, geo(spark)).collect()
    assert sorted((r.transfer_type, r.municipality_code) for r in fact) == [("T", "3550308"), ("t", None)]
    q = {(r.pos, r.reason) for r in transfers.quarantined_records(df, geo(spark)).collect()}
    assert q == {(1, "duplicate_key"), (3, "no_amount"), (4, "duplicate_key")}


PAGE_SCHEMA = "dataset string, page int, fetched_at timestamp, content_type string, requires_pagination boolean, body string"


def pages(spark, rows):
    t0 = dt.datetime(2016, 1, 1)
    return spark.createDataFrame(
        [(d, p, t0 + dt.timedelta(minutes=i), "application/json", pag, b) for i, (d, p, pag, b) in enumerate(rows)], PAGE_SCHEMA
    )


def test_consolidate_stop_rules(spark):
    df = pages(spark, [("a", 1, True, '[{"x":1},{"x":2}]'), ("a", 2, True, '{"x":3}'), ("a", 3, True, "[]"), ("a", 4, True, '[{"x":4}]'),
                       ("b", 1, True, '[{"y":1}]'), ("b", 3, True, '[{"y":3}]'),
                       ("c", 1, False, '[{"z":1}]'), ("c", 2, False, '[{"z":2}]'),
                       ("d", 1, True, "<html>"), ("e", 1, True, '[{"w":1}]'), ("e", 1, True, '[{"w":9}]')])
    out = landing.consolidate(df).orderBy("dataset", "seq").collect()
    got = [(r.dataset, r.seq, r.page, r.pos, json.loads(r.record)) for r in out]
    assert got == [("a", 0, 1, 0, {"x": 1}), ("a", 1, 1, 1, {"x": 2}), ("a", 2, 2, 0, {"x": 3}),
                   ("b", 0, 1, 0, {"y": 1}), ("c", 0, 1, 0, {"z": 1}), ("e", 0, 1, 0, {"w": 9})]


def test_resume_from_checkpoints(spark):
    df = pages(spark, [("a", 1, True, '[{"x":1}]'), ("a", 2, True, '[{"x":2},{"x":3}]'), ("a", 3, True, "[]"),
                       ("b", 1, True, '[{"y":1}]'), ("b", 2, True, "<html>"), ("c", 5, True, '[{"z":1}]')])
    cps = spark.createDataFrame([("a", 1, 1, "2016-01-01T00:00:00", True), ("b", 4, 9, "2016-01-01T00:00:00", False),
                                 ("d", 2, 7, "2016-01-01T00:00:00", True)],
                                "dataset string, last_page bigint, total_records bigint, last_updated string, completed boolean")
    records, result = landing.resume_from_checkpoints(df, cps)
    got = {r.dataset: (r.start_page, r.new_records, r.last_page, r.total_records, r.completed) for r in result.collect()}
    assert got == {"a": (2, 2, 2, 3, True), "b": (1, 1, 1, 1, False), "c": (1, 0, 0, 0, False), "d": (3, 0, 2, 7, True)}
    assert sorted((r.dataset, r.seq) for r in records.collect()) == [("a", 1), ("a", 2), ("b", 0)]


def test_content_hash_decisions(spark):
    df = pages(spark, [("a", 1, True, "[1]"), ("a", 1, True, "[1]"), ("a", 2, True, "[2]"), ("a", 2, True, "[3]"), ("a", 3, True, "[4]")])
    got = {(r.page, r.action) for r in landing.content_hash_decisions(df).collect()}
    assert got == {(1, "skip"), (2, "land"), (3, "land")}
    fast = {(r.page, r.action) for r in landing.content_hash_decisions(df, fast=True).collect()}
    assert fast == {(1, "skip"), (2, "skip"), (3, "land")}


def test_expand_month_ranges(spark):
    ranges = spark.createDataFrame([("r1", "federal_transfers_2013.json", "11/2013", "02/2014", True),
                                    ("r2", "x_2016.json", "03/2016", "03/2016", True), ("r3", "y.json", "05/2017", "02/2017", True),
                                    ("r4", "z.json", None, None, True)],
                                   "name string, filename string, start_month string, end_month string, requires_pagination boolean")
    landed = transfer_df(spark, [{"valor": 1}], "federal_transfers_2013_12.json")
    got = sorted((r.source_name, r.file_name, r.mes_ano, r.landed) for r in landing.expand_ranges(ranges, landed).collect())
    assert got == [("r1", "federal_transfers_2013_11.json", "11/2013", False), ("r1", "federal_transfers_2013_12.json", "12/2013", True),
                   ("r1", "federal_transfers_2014_01.json", "01/2014", False), ("r1", "federal_transfers_2014_02.json", "02/2014", False),
                   ("r2", "x_2016_03.json", "03/2016", False)]


def test_partitioned_write_replaces_only_written_months(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = lake.write_partitioned_transfers(spark, sf001, lake_root=root)
    n = full.count()
    assert dict(full.dtypes)["year"] == "bigint"
    table = f"{root}/silver/fact_federal_transfers_by_month"
    months = glob.glob(f"{table}/year=*/month=*")
    files = glob.glob(f"{table}/year=*/month=*/*.parquet")
    assert months and len(files) <= 2 * len(months)
    lk = Lake(spark, root)
    may = full.where((F.col("year") == 2014) & (F.col("month") == 5)).count()
    one_month = full.where((F.col("year") == 2014) & (F.col("month") == 5)).orderBy("transfer_amount").limit(3).checkpoint()
    lk.write(one_month, "silver", "fact_federal_transfers_by_month", partition_by=["year", "month"])
    after = lk.read("silver", "fact_federal_transfers_by_month", SILVER["fact_federal_transfers"])
    assert after.count() == n - may + 3


def test_build_lake_and_refresh(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    status = {r.table_name: (r.status, r.records_out) for r in lake.build_lake(spark, sf001, lake_root=root).collect()}
    assert len(status) == 11 and all(s == "SUCCESS" and n > 0 for s, n in status.values())
    lk = Lake(spark, root)
    assert lk.audit_log().count() == 11
    first = {r.table_name: r.reason for r in lake.refresh_tables(spark, sf001, lk).collect()}
    assert set(first.values()) == {"up_to_date"}
    only = lake.build_lake(spark, sf001, family="gold", lake_root=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert {r.status for r in only} == {"FAILED"} and len(only) == 4


def test_refresh_lake_rebuilds_only_gold_tables_whose_inputs_changed(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake.build_lake(spark, sf, lake_root=root).collect()
    lk = Lake(spark, root)
    assert lk.versions().count() == 11
    first = {(r.layer, r.table_name): r.reason for r in lake.refresh_lake(spark, sf, lk).collect()}
    assert len(first) == 11 and set(first.values()) == {"up_to_date"}

    # Republish the sanctions table without one registry and with its recorded sources, as if its
    # rows had changed while its source files had not.
    registries = {r.registry_type for r in lk.read("silver", "fact_sanctions").select("registry_type").distinct().collect()}
    dropped = sorted(registries)[0]
    changed = lk.read("silver", "fact_sanctions", SILVER["fact_sanctions"]).where(F.col("registry_type") != dropped).checkpoint()
    sources = [tuple(r) for r in lk.manifest().where(F.col("table_name") == "fact_sanctions").select("source_file", "md5").collect()]
    publish(lk, changed, "fact_sanctions", "silver", spark.createDataFrame(sources, "source_file string, md5 string"))

    second = {(r.layer, r.table_name): r.reason for r in lake.refresh_lake(spark, sf, lk).collect()}
    readers = {("gold", "agg_state_summary"), ("gold", "agg_sanctions_summary"), ("gold", "analysis_compliance")}
    assert {k for k, v in second.items() if v != "up_to_date"} == readers
    assert all(second[k] == "sources_changed" for k in readers)
    summary = {r.registry_type for r in lk.read("gold", "agg_sanctions_summary").collect()}
    assert summary == registries - {dropped}
    third = {r.reason for r in lake.refresh_lake(spark, sf, lk).collect()}
    assert third == {"up_to_date"}


def test_stream_equals_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = spark.read.parquet(f"{sf001}/transfer_records.parquet")
    cut = dt.datetime(2014, 8, 1)
    records.where(F.col("landed_at") < cut).coalesce(1).write.parquet(f"{base}/landing/part_000")
    records.where(F.col("landed_at") >= cut).coalesce(1).write.parquet(f"{base}/landing/part_001")
    g = Geography(spark.read.parquet(f"{sf001}/geo_states.parquet"))
    for _ in range(2):
        stream_jobs.start_fact_stream(spark, f"{base}/landing/part_*", f"{base}/out", g, max_files_per_trigger=1).awaitTermination()
    got = stream_jobs.read_fact_table(spark, f"{base}/out")
    batch = transfers.fact_federal_transfers(records, g)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_validate_payloads_is_strict(spark):
    # Made-up page bodies, including malformed ones.
    rows = [("ds", 1, True, '[{"a":1}]'), ("ds", 2, True, "[1] [2]"), ("ds", 3, True, '{"a":1},'), ("ds", 4, True, ""),
            ("ds", 5, True, "  "), ("ds", 6, True, ' {"a": 1} '), ("census_x", 7, False, '[{"h":1}]'), ("ds", 8, True, '[{"a":1}')]
    df = pages(spark, rows).withColumn("content_type", F.when(F.col("page") == 1, "Application/JSON; charset=utf-8").otherwise("application/json"))
    got = {r.page: (r.status, r.landable) for r in landing.validate_pages(df).collect()}
    assert got == {1: ("ok", True), 2: ("invalid_json", False), 3: ("invalid_json", False), 4: ("empty", False),
                   5: ("invalid_json", False), 6: ("ok", True), 7: ("header_only", True), 8: ("invalid_json", False)}


def test_read_json_array_files(spark):
    from civicspark.sources.pages import read_json_array_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.json", "w", encoding="utf-8") as f:
        f.write('[{"D1C": "Município"}, {"D1C": "3550308", "V": "1,5"}]')
    with open(f"{folder}/b.json", "w", encoding="utf-8") as f:
        f.write("not json")
    rows = read_json_array_files(spark, f"{folder}/*.json").orderBy("source_file", "pos").collect()
    assert [(r.source_file.endswith("a.json"), r.pos, json.loads(r.record)) for r in rows] == [
        (True, 0, {"D1C": "Município"}),
        (True, 1, {"D1C": "3550308", "V": "1,5"}),
    ]


def test_file_duplicates_compare_texts_exactly(spark):
    rows = [("a.json", '{"x":1}'), ("a.json", '{"x":1}'), ("a.json", '{"x": 1}'), ("a.json", '{"y":1,"x":1}'),
            ("a.json", '{"x":1,"y":1}'), ("a.json", None), ("b.json", '{"x":1}'), ("b.json", None), ("b.json", None)]
    df = spark.createDataFrame(rows, "file_name string, record string")
    out = {r.file_name: (r.records, r.distinct_records, r.repeats) for r in transfers.file_duplicates_table(df).collect()}
    assert out == {"a.json": (6, 4, 2), "b.json": (3, 1, 2)}


def test_publish_keeps_previous_table_on_empty_result(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lk = Lake(spark, root)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert publish(lk, first, "t", "silver").records_out == 2
    empty = first.where("k > 10")
    assert publish(lk, empty, "t", "silver").status == "FAILED"
    assert sorted(tuple(r) for r in lk.read("silver", "t").collect()) == [(1, "a"), (2, "b")]
    assert [r.record_count for r in lk.versions().collect()] == [2]


def test_late_landed_counts_per_landing_time(spark):
    t0 = dt.datetime(2020, 1, 1)
    week = dt.timedelta(days=7)
    rows = [("a", t0), ("a", t0 + week), ("a", t0 + week + dt.timedelta(seconds=1)), ("a", t0 + week + dt.timedelta(seconds=1)),
            ("a", None), ("b", None), (None, t0)]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp")
    out = {r.file_name: (r.first_landed, r.last_landed, r.late_records) for r in transfers.late_landed_table(df).collect()}
    assert out == {"a": (t0, t0 + week + dt.timedelta(seconds=1), 2), "b": (None, None, 0)}
