"""Queries against their reference SQL, on the regular tables and on the odd copy (nulls, repeats)."""

from __future__ import annotations

import pytest

from civicspark.plans import analysis, census, lake, sanctions, transfers
from civicspark.plans.gold import sanctions_summary
from civicspark.sources.raw import geography, read_raw

from .compare import assert_matches_sql

CASES = {
    "monthly_files": lambda s, r: transfers.scan_monthly_files(s, r),
    "late_landed_records": lambda s, r: transfers.late_landed_records(s, r),
    "file_duplicates": lambda s, r: transfers.transfer_file_duplicates(s, r),
    "audit_runs": lambda s, r: lake.audit_runs(s, r),
    "geo_codes": lambda s, r: census.clean_geo_codes(s, r),
    "census_integers": lambda s, r: census.clean_integers(s, r),
    "census_decimals": lambda s, r: census.clean_decimals(s, r),
    "geo_hierarchy": lambda s, r: census.enrich_geo_hierarchy(s, r),
    "fact_population": lambda s, r: census.fact_population(read_raw(s, r, "census_rows"), geography(s, r)),
    "dim_municipalities": lambda s, r: census.dim_municipalities(read_raw(s, r, "census_rows"), geography(s, r)),
    "source_changes": lambda s, r: lake.detect_source_changes(s, r),
    "resolved_transfer_fields": lambda s, r: transfers.coalesce_field_aliases(s, r),
    "fact_federal_transfers": lambda s, r: transfers.fact_federal_transfers(read_raw(s, r, "transfer_records"), geography(s, r)),
    "sanction_entity_types": lambda s, r: sanctions.classify_entities(s, r),
    "sanction_masked_ids": lambda s, r: sanctions.mask_tax_ids(s, r),
    "sanction_states": lambda s, r: sanctions.normalize_states(s, r),
    "sanction_start_dates": lambda s, r: sanctions.clean_dates(s, r),
    "sanction_labels": lambda s, r: sanctions.flatten_nested_fields(s, r),
    "sanction_ids": lambda s, r: sanctions.assign_surrogate_ids(s, r),
    "active_sanctions": lambda s, r: sanctions.active_sanctions_on_date(s, r),
    "sanctions_by_start_year": lambda s, r: sanctions.sanctions_by_start_year(s, r),
    "cross_registry_entities": lambda s, r: sanctions.cross_registry_entities(s, r),
    "sanctions_summary": lambda s, r: sanctions_summary(sanctions.sanctions_fact(s, r)),
    "fact_sanitation": lambda s, r: census.fact_sanitation(read_raw(s, r, "census_rows"), geography(s, r)),
    "fact_literacy": lambda s, r: census.fact_literacy(read_raw(s, r, "census_rows"), geography(s, r)),
    "fact_income": lambda s, r: census.fact_income(read_raw(s, r, "census_rows"), geography(s, r)),
    "municipality_socioeconomic": lambda s, r: analysis.socioeconomic_table(lake.RawInputs(s, r)),
    "state_summary": lambda s, r: _state_summary(s, r),
    "analysis_compliance": lambda s, r: analysis.analysis_compliance(s, r),
    "regional_comparison": lambda s, r: analysis.regional_comparison(s, r),
    "top_population_growth": lambda s, r: analysis.top_population_growth(s, r),
    "transfers_by_state_month": lambda s, r: analysis.transfers_by_state_month(s, r),
    "transfers_per_capita": lambda s, r: analysis.transfers_per_capita(s, r),
    "top_transfer_agencies": lambda s, r: analysis.top_transfer_agencies(s, r),
    "top_municipalities_by_transfers": lambda s, r: analysis.top_municipalities_by_transfers(s, r),
    "derive_month": lambda s, r: transfers.derive_month(s, r),
    "late_transfer_records": lambda s, r: transfers.late_transfer_records(s, r),
    "quarantine_transfer_records": lambda s, r: transfers.quarantined_records(read_raw(s, r, "transfer_records"), geography(s, r)),
    "sanctions_registry_state_pivot": lambda s, r: sanctions.sanctions_registry_state_pivot(s, r),
    "correlation_matrix": lambda s, r: analysis.correlation_matrix(s, r),
}


def _state_summary(s, r):
    from civicspark.plans.gold import state_summary

    raw = lake.RawInputs(s, r)
    frames = {n: lake.silver_frame(raw, n) for n in ["dim_municipalities", "fact_population", "fact_income", "fact_sanctions"]}
    return state_summary(frames["dim_municipalities"], frames["fact_population"], frames["fact_income"], frames["fact_sanctions"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_sanctions_matches_reference_sql(spark, request, which):
    from civicspark.plans.sanctions import fact_sanctions

    root = request.getfixturevalue(which)
    df = fact_sanctions(read_raw(spark, root, "sanction_records"), geography(spark, root))
    assert_matches_sql(df, root, "fact_sanctions")
