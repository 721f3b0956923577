"""Physical plans: no Python UDFs, no cartesian products, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from civicspark.plans import analysis, census, lake, sanctions, transfers
from civicspark.sources.raw import geography, read_raw

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = {
    "fact_transfers": lambda s, r: transfers.fact_federal_transfers(read_raw(s, r, "transfer_records"), geography(s, r)),
    "fact_sanctions": lambda s, r: sanctions.sanctions_fact(s, r),
    "analysis": lambda s, r: analysis.analysis_compliance(s, r),
    "by_state_month": lambda s, r: analysis.transfers_by_state_month(s, r),
    "quarantine": lambda s, r: transfers.quarantined_records(read_raw(s, r, "transfer_records"), geography(s, r)),
    "detect_changes": lambda s, r: lake.detect_source_changes(s, r),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_or_cartesian_nodes(spark, sf001, name):
    text = plan_text(QUERIES[name](spark, sf001))
    assert not [b for b in BANNED if b in text]


def test_census_scan_prunes_columns_and_pushes_file_filter(spark, sf001):
    df = census.fact_population(read_raw(spark, sf001, "census_rows"), geography(spark, sf001))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(pos), GreaterThan(pos,0), Or(" in text or "In(file_name" in text
    assert "ReadSchema: struct<file_name:string,pos:bigint,d1c:string,v:string>" in text


def test_transfer_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(transfers.fact_federal_transfers(read_raw(spark, sf001, "transfer_records"), geography(spark, sf001)))
    assert "ReadSchema: struct<file_name:string,pos:bigint,record:string>" in text


def test_state_table_is_broadcast(spark, sf001):
    text = plan_text(census.dim_municipalities(read_raw(spark, sf001, "census_rows"), geography(spark, sf001)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_quarantine_fetches_text_without_shuffling_the_raw_records(spark, sf001):
    records, geo = read_raw(spark, sf001, "transfer_records"), geography(spark, sf001)
    small = transfers.quarantined_records(records, geo)
    small.collect()
    assert "BroadcastHashJoin" in plan_text(small)


def test_file_duplicates_shuffle_digests_not_text(spark, sf001):
    df = transfers.file_duplicates_table(read_raw(spark, sf001, "transfer_records"))
    df.collect()
    exchanges = [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "record" in line]
    assert "ReadSchema: struct<file_name:string,record:string>" in plan_text(df)


def test_anomaly_statistics_are_broadcast_to_the_transfers(spark, sf001):
    from civicspark.plans.lake import RawInputs, silver_frame

    fact = silver_frame(RawInputs(spark, sf001), "fact_federal_transfers")
    assert "BroadcastHashJoin" in plan_text(analysis.anomalies(fact))


def test_consolidation_reads_page_bodies_once_after_the_index(spark, sf001):
    from civicspark.plans import landing

    text = plan_text(landing.consolidate(read_raw(spark, sf001, "landed_pages")))
    assert text.count("body:string>") == 1
