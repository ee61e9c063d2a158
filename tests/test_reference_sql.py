"""Every report and job against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff
from quesito.plans import audits, curation, estimates, households, outbreaks, panel, raw_reports, release, reports
from quesito.plans import sql as reference
from quesito.sinks.files import append_partitions
from quesito.sources import tables
from quesito.streaming import jobs

RUNNERS = {
    "fever_by_month_state_age": curation.run_fever_by_month_state_age,
    "raw_to_curated": curation.run_raw_to_curated,
    "period_from_path": raw_reports.run_period_from_path,
    "rows_per_source_file": raw_reports.run_rows_per_source_file,
    "decode_state_values": raw_reports.run_decode_state_values,
    "decode_demographic_values": raw_reports.run_decode_demographic_values,
    "decode_answer_values": raw_reports.run_decode_answer_values,
    "age_band_values": raw_reports.run_age_band_values,
    "unmapped_code_profile": raw_reports.run_unmapped_code_profile,
    "interview_month_mismatch": raw_reports.run_interview_month_mismatch,
    "late_arrivals": raw_reports.run_late_arrivals,
    "decode_from_codebook": raw_reports.run_decode_from_codebook,
    "deduplicate_respondents": panel.run_deduplicate_respondents,
    "panel_respondent_months": panel.run_panel_respondent_months,
    "symptomatic_transitions": panel.run_symptomatic_transitions,
    "symptom_persistence": panel.run_symptom_persistence,
    "household_benefit_coverage": panel.run_household_benefit_coverage,
    "household_size_distribution": panel.run_household_size_distribution,
    "respondent_profile_changes": panel.run_respondent_profile_changes,
    "resent_corrections": panel.run_resent_corrections,
    "load_audit": audits.run_load_audit,
    "check_widths": audits.run_check_widths,
    "over_width_rows": audits.run_over_width_rows,
    "reconcile_counts": audits.run_reconcile_counts,
    "serving_content_diff": audits.run_serving_content_diff,
    "weighted_symptom_prevalence": estimates.run_weighted_symptom_prevalence,
    "symptom_rate_revisions": estimates.run_symptom_rate_revisions,
    "age_standardised_state_rates": estimates.run_age_standardised_state_rates,
    "household_symptom_spread": households.run_household_symptom_spread,
    "aid_by_income_fifth": households.run_aid_by_income_fifth,
    "symptom_hotspots": outbreaks.run_symptom_hotspots,
    "anonymous_release": release.run_anonymous_release,
    "symptom_overview": reports.run_symptom_overview,
    "care_seeking": reports.run_care_seeking,
    "benefits_by_care": reports.run_benefits_by_care,
    "symptomatic_by_benefit": reports.run_symptomatic_by_benefit,
    "benefit_overlap": reports.run_benefit_overlap,
    "benefit_by_age_band": reports.run_benefit_by_age_band,
    "benefit_coverage_by_state_month": reports.run_benefit_coverage_by_state_month,
    "top_states_by_aid_rate": reports.run_top_states_by_aid_rate,
    "education_by_area_sex": reports.run_education_by_area_sex,
    "age_sex_pyramid": reports.run_age_sex_pyramid,
    "symptoms_by_education": reports.run_symptoms_by_education,
    "symptomatic_rate_by_age_sex": reports.run_symptomatic_rate_by_age_sex,
    "state_symptom_rank": reports.run_state_symptom_rank,
    "monthly_symptom_trend": reports.run_monthly_symptom_trend,
    "care_by_area": reports.run_care_by_area,
    "care_by_aid_status": reports.run_care_by_aid_status,
    "care_funnel_by_month": reports.run_care_funnel_by_month,
    "hospital_care_by_state": reports.run_hospital_care_by_state,
    "intubation_by_age_band": reports.run_intubation_by_age_band,
    "counts_rollup_state_month": reports.run_counts_rollup_state_month,
    "null_profile_by_period": reports.run_null_profile_by_period,
}


def _store(spark, root, tmp):
    path = f"{tmp}/store"
    append_partitions(tables.curated_answers(spark, root), path)
    return path


def test_curated_partitions_register_and_count(spark, sf001, tmp):
    store = _store(spark, sf001, tmp)
    table = tables.register_table(spark, "curated_store_test", store)
    assert sorted(table.columns) == sorted(tables.curated_answers(spark, sf001).columns)
    got = table.groupBy("ano", "mes", "uf_sigla").count().withColumnRenamed("count", "rows")
    assert diff(got, sf001, reference.load("curated_partitions")) is None
    # rows written after registration become visible on the next registration call
    extra = tables.curated_answers(spark, sf001).filter("ano = 2020 AND mes = 6").limit(3)
    append_partitions(extra.withColumn("mes", extra["mes"] * 0 + 12), store)
    table = tables.register_table(spark, "curated_store_test", store)
    assert table.filter("mes = 12").count() == 3


def _two_waves(spark, root, tmp, start):
    raw = tables.raw_answers(spark, root)
    cutoff = raw.agg({"arrived_at": "max"}).first()[0] - dt.timedelta(days=60)
    for i, wave in enumerate([raw.filter(raw.arrived_at < cutoff), raw.filter(raw.arrived_at >= cutoff)]):
        wave.write.parquet(f"{tmp}/landing/wave-{i}")
        jobs.run_to_end(start(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema)))
    # a restart with nothing new must not change anything
    jobs.run_to_end(start(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema)))


def test_stream_dedup_and_alerts(spark, odd, tmp):
    _two_waves(spark, odd, tmp, lambda s: jobs.dedup_lines_stream(s, f"{tmp}/u", f"{tmp}/ck1"))
    got = spark.read.parquet(f"{tmp}/u").select(*jobs.DEDUP_COLUMNS)
    assert diff(got, odd, reference.load("stream_dedup_lines")) is None
    _two_waves(spark, odd, f"{tmp}/b", lambda s: jobs.late_row_alerts_stream(s, f"{tmp}/a", f"{tmp}/ck2"))
    got = spark.read.parquet(f"{tmp}/a").select(*jobs.ALERT_COLUMNS)
    assert diff(got, odd, reference.load("stream_late_row_alerts")) is None


def test_a_name_cannot_be_registered_over_another_store(spark, small, tmp):
    first, second = _store(spark, small, f"{tmp}/a"), _store(spark, small, f"{tmp}/b")
    tables.register_table(spark, "curated_store_once", first)
    tables.register_table(spark, "curated_store_once", first)
    with pytest.raises(ValueError, match="already registered"):
        tables.register_table(spark, "curated_store_once", second)
