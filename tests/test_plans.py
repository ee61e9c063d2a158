"""The physical plans keep the shapes that make the jobs scale."""

from __future__ import annotations

import re

from quesito.plans import panel, raw_reports, reports
from quesito.sources import legacy, tables


def plan_of(df) -> str:
    df.collect()  # the plan of the run itself, with what it reuses
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def scanned_columns(plan: str) -> list[set[str]]:
    return [set(re.sub(r"#\d+L?", "", m).split(","))
            for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_report_scans_only_the_columns_it_uses(spark, small):
    plan = plan_of(reports.symptom_overview(tables.curated_answers(spark, small)))
    assert scanned_columns(plan) == [{"ano", "mes", "uf_sigla", "febre", "tosse", "dificuldade_respirar",
                                      "perda_olfato_paladar", "fadiga"}]
    assert "partial_count" in plan and "Python" not in plan


def test_reports_and_profiles_read_their_rows_once(spark, small):
    trend = plan_of(reports.monthly_symptom_trend(tables.curated_answers(spark, small)))
    assert len(scanned_columns(trend)) == 1
    shape = plan_of(legacy.shape_report(tables.raw_lines(spark, small), tables.landed_files(spark, small)))
    assert len(scanned_columns(shape)) == 2  # the lines and the manifest


def test_month_pairs_read_the_raw_rows_once(spark, small):
    plan = plan_of(panel.symptomatic_transitions(tables.raw_answers(spark, small)))
    assert len(scanned_columns(plan)) == 1
    assert "Join" not in plan and "Window" in plan


def test_codebook_decode_is_a_projection_of_the_raw_rows(spark, small):
    df = raw_reports.decode_from_codebook(tables.raw_answers(spark, small), tables.codebook(spark, small))
    plan = plan_of(df)
    assert "Join" not in plan and "Exchange" not in plan


def test_legacy_lines_join_a_broadcast_file_table(spark, small):
    plan = plan_of(legacy.parse_lines(tables.raw_lines(spark, small), tables.landed_files(spark, small)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_partitioned_write_rebalances_on_the_partition_columns(spark, small):
    from pyspark.sql import functions as F

    from quesito.plans.curation import curate

    cur = curate(tables.raw_answers(spark, small))
    plan = cur.hint("rebalance", *[F.col(c) for c in ("ano", "mes", "uf_sigla")])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "Python" not in plan
    assert len(scanned_columns(plan)) == 1 and len(scanned_columns(plan)[0]) == 19
