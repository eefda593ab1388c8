"""Plan checks: the history stays in the JVM, joins are keyed, filters reach the scans."""

from __future__ import annotations

import os

from windledger.config import RunConfig
from windledger.plans import history, steps
from windledger.sources.readers import size_shuffles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_has_no_python_udf_or_cartesian_product(spark, data_root):
    plan = _plan(history.clean_history(spark, os.path.join(data_root, "sf0.001"), RunConfig()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_history_start_is_pushed_to_the_observation_scan(spark, data_root):
    plan = _plan(steps.observed_wind(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(gdate), GreaterThanOrEqual(gdate,20110101)]" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(steps.metered_generators(spark, os.path.join(data_root, "sf0.001")))
    meter_scan = [line for line in plan.splitlines() if "gen_metered_data" in line]
    assert meter_scan and all("ReadSchema: struct<gen_id:bigint>" in line for line in meter_scan)


def test_numbering_windows_are_never_keyed_by_generator_alone(spark, data_root):
    plan = _plan(steps.number_readings(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_history_reads_each_fact_table_once(spark, data_root):
    plan = _plan(history.clean_history(spark, os.path.join(data_root, "sf0.001"), RunConfig()))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for table in ("gen_metered_data", "vactweather", "weather_frcst_data"):
        assert sum(f"{table}.parquet" in line for line in scans) == 1, table


def test_status_reports_build_the_paired_series_once(spark, data_root):
    for report in (history.extraction_status, history.cleaning_stage_counts):
        plan = _plan(report(spark, os.path.join(data_root, "sf0.001"), RunConfig()))
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        reads = lambda table: sum(f"{table}.parquet" in line for line in scans)
        # The meter table is read once more for the generators without any pair.
        assert (reads("gen_metered_data"), reads("vactweather"), reads("weather_frcst_data")) == (2, 1, 1)


def test_history_start_is_pushed_to_the_meter_scan(spark, data_root):
    plan = _plan(steps.metered_output(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(metered_datetime,2011-01-01)" in plan


def test_shuffle_partitions_follow_the_input_size(spark, data_root):
    n = size_shuffles(spark, os.path.join(data_root, "sf0.001", "gen_metered_data.parquet"))
    assert n is None or n >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tasks_take_no_more_of_a_larger_input(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/readings.parquet")
    size_shuffles(spark, f"{tmp_path}/readings.parquet")
    for bytes_in_task in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        assert int(spark.conf.get(bytes_in_task)) <= 32 << 20


def test_a_task_groups_few_readings(spark, tmp_path):
    """At 6 bytes a reading in Parquet, and over 100 in the tables that group them."""
    spark.range(10).write.parquet(f"{tmp_path}/few.parquet")
    size_shuffles(spark, f"{tmp_path}/few.parquet")
    for bytes_in_task in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        assert int(spark.conf.get(bytes_in_task)) // 6 * 100 < 200 << 20


def test_the_layout_of_meter_times_is_matched_once(spark, data_root):
    plan = _plan(steps.metered_output(spark, os.path.join(data_root, "sf0.001")))
    (result,) = [line for line in plan.splitlines() if "Project [" in line]
    assert "AS datetime" in result and "RLIKE" not in result and "RLIKE" in plan
