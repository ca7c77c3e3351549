"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_loan, write_tables
from tractlens.etl.loans import IdResolver, enrich
from tractlens.operators import sizing
from tractlens.operators.joins import lookup_join
from tractlens.operators.keys import positions_within
from tractlens.operators.sizing import (
    get_broadcast_threshold,
    estimate_decoded_bytes,
    fits_broadcast,
    prepare_lookup_table,
    repartition_small_input,
)
from tractlens.plans import (
    dashboard,
    disparities,
    intake,
    models,
    questions,
    views,
)
from tractlens.schemas import TRACT_KEY
from tractlens.sources.tables import Tables
from tractlens.sources.workspace import cached, materialize
from tractlens.streaming.loans import with_version_counts

# Disable broadcast joins and lower the thresholds so that AQE detects skew in test-sized tables.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
NUM_ROWS = 90_000


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_id_resolver_splits_skewed_tract_across_tasks(spark, tmp_path, settings):
    settings(LARGE_CLUSTER_CONF)
    input_dir = write_tables(
        tmp_path,
        wh_borrowers=[make_loan(borrower_id=1)],
        wh_tracts=[
            make_loan(tract_id=i, county_id=7, tract_2020=i) for i in range(3000)
        ],
        wh_counties=[(7, 17, 31, "Ash")],
        wh_metros=[(1, 16980, "Lakeside")],
    )
    column_exprs = make_loan(
        record_num_sf_ctf="xxhash64(id)", tract_2020="if(id % 3 = 0, 0, id % 3000)"
    )
    loans_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    resolved_df = IdResolver(*Tables(spark, input_dir).loan_dimensions()).resolve(
        loans_df
    )
    assert get_max_task_share(resolved_df) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_unsalted_join(
    spark, settings, how
):
    settings(LARGE_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"})
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(NUM_ROWS, numPartitions=32).selectExpr(key_expr)
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id + 1 AS value")
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert get_max_task_share(salted_df) < 0.1 < 0.33 < get_max_task_share(unsalted_df)


def test_version_count_join_splits_hot_key_across_tasks(spark, settings):
    settings(LARGE_CLUSTER_CONF)
    versions_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        *(f"if(id % 3 = 0, 0, id) AS {name}" for name in TRACT_KEY),
        "sha2(string(id), 256) AS attributes",
    )
    assert get_max_task_share(with_version_counts(versions_df)) < 0.1


def test_derived_table_is_broadcast_only_if_actual_size_fits_threshold(
    spark, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    assert get_broadcast_threshold(spark) == 20 * 1024
    facts_df = spark.range(10**9)
    source_df = spark.range(200_000)
    assert "BroadcastHashJoin" in plan_of(
        facts_df.join(prepare_lookup_table(source_df.where("id < 9")), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        facts_df.join(prepare_lookup_table(source_df.where("id > 9")), "id")
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('a', 9999)",
        "array(struct(repeat('a', 9999)))",
        "map(1, array_repeat(0, 2000))",
    ],
)
def test_table_is_not_broadcast_if_decoded_size_exceeds_threshold(
    spark, settings, plan_of, value
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    lookup_df = materialize(spark.range(200).selectExpr("id", f"{value} AS value"))
    assert 2_000_000 < estimate_decoded_bytes(lookup_df) < 4_000_000
    assert "Broadcast" not in plan_of(
        lookup_join(spark.range(10**6), lookup_df, ["id"])
    )
    assert fits_broadcast(lookup_df.select("id")) and fits_broadcast(
        lookup_df.where("id < 9")
    )


def test_row_numbering_splits_large_group_across_tasks(spark, settings):
    settings(LARGE_CLUSTER_CONF)
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 3000) AS key"
    )
    numbered_df = positions_within(skewed_df, ["key"], ["id"])
    assert numbered_df.where("position <> id div nvl2(key, 3000, 3)").isEmpty()
    assert numbered_df.where(
        f"group_size <> {NUM_ROWS} div nvl2(key, 3000, 3)"
    ).isEmpty()
    assert get_max_task_share(numbered_df) < 0.2


def test_only_small_inputs_are_repartitioned_for_parallelism(
    spark, awkward_dir, plan_of, monkeypatch
):
    loans_df = Tables(spark, awkward_dir)["loan_records"]
    assert "Exchange" in plan_of(repartition_small_input(loans_df))
    assert "Exchange" not in plan_of(repartition_small_input(spark.range(10**12)))
    monkeypatch.setattr(sizing, "_SMALL_BYTES_PER_CORE", 10)
    assert "Exchange" not in plan_of(repartition_small_input(loans_df))


def test_metro_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(views.metro_loans(spark, sample_dir))
    assert "EqualTo(state_fips,17)" in plan and "EqualTo(cbsa_metro_code,16980)" in plan


def test_filters_are_pushed_down_for_narrower_integer_types(
    spark, awkward_dir, tmp_path, plan_of
):
    loans_df = Tables(spark, awkward_dir)["loan_records"]
    downcast_df = loans_df.withColumn(
        "cbsa_metro_code", loans_df.cbsa_metro_code.cast("int")
    )
    downcast_df.write.parquet(
        str(tmp_path / "loan_records.parquet"), partitionBy="state_fips"
    )
    metro_df = views.metro_loans(spark, tmp_path)
    assert re.search(
        r"PartitionFilters: .*= 17.*EqualTo\(cbsa_metro_code,16980\)", plan_of(metro_df)
    )
    assert_same_rows(metro_df, views.metro_loans(spark, awkward_dir))


def test_query_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(questions.ltv_by_underserved(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "tract_id:bigint,area_concentrated_poverty:int",
        "tract_id:bigint,ltv:decimal(6,2)",
    ]


def test_salting_preserves_column_pruning_and_predicate_pushdown(
    spark, sample_dir, settings, plan_of
):
    settings(LARGE_CLUSTER_CONF)
    counties_df = Tables(spark, sample_dir)["county_list"]
    plan = plan_of(
        enrich(views.metro_loans(spark, sample_dir), counties_df).select("county_name")
    )
    assert "_salt" in plan and "EqualTo(cbsa_metro_code,16980)" in plan
    assert "struct<state_fips:bigint,county_fips:bigint,cbsa_metro_code:bigint>" in plan


def test_fact_tables_are_aggregated_before_joins(spark, sample_dir, plan_of):
    nodes = plan_of(
        questions.county_terms_vs_delinquency(spark, sample_dir)
    ).splitlines()
    for fact_table in ("wh_loans", "wh_delinquency"):
        (scan_index,) = (
            index for index, node in enumerate(nodes) if fact_table in node
        )
        nodes_above_scan = (
            node
            for node in reversed(nodes[:scan_index])
            if not re.search("Filter|Project", node)
        )
        assert "partial_" in next(nodes_above_scan)


def test_generated_parser_stays_under_jit_method_size_limit(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    intake.loan_files_rejects(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_preview_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(intake.source_preview(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboard.overview_kpis,
        dashboard.cohort_means,
        disparities.two_sample_ttest,
        disparities.ttest_by_county,
        disparities.bootstrap_rate_gap,
        disparities.terms_by_demographic,
        disparities.pearson_test,
        models.ols_residuals,
    ],
)
def test_statistics_scan_loans_once_and_run_in_jvm(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("loan_records.parquet") == 1
    assert not re.search("Python|InArrow|InPandas|Window|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (dashboard.dashboard_refresh, "loan_records", 3),
        (dashboard.dashboard_refresh, "wh_delinquency", 2),
        (disparities.delinquency_by_underserved, "loan_records", 1),
    ],
)
def test_large_tables_have_expected_scan_count(
    spark, awkward_dir, monkeypatch, job, table, scans
):
    scan_count = spark.sparkContext.accumulator(0)
    original_as_stored = Tables.as_stored

    def count_scan(batches):
        scan_count.add(1)
        return batches

    def instrumented_as_stored(tables: Tables, name: str):
        df = original_as_stored(tables, name)
        return df.mapInArrow(count_scan, df.schema) if name == table else df

    monkeypatch.setattr(Tables, "as_stored", instrumented_as_stored)
    job(spark, awkward_dir).collect()
    assert scan_count.value == scans


def test_small_cached_aggregate_is_coalesced_to_one_partition(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    counts_df = spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    with cached(counts_df):
        assert counts_df.count() == 500
        assert counts_df.selectExpr("spark_partition_id()").distinct().count() == 1
