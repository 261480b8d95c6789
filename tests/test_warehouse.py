"""Publishing, catalog binding, full refreshes and the report suite."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from spokes import jobs, schemas
from spokes.operators.versions import merge_deliveries
from spokes.plans.warehouse import PUBLISHED_TABLES, Warehouse, build_warehouse, run_report_suite
from spokes.sources.exports import RawExports
from spokes.sources.storage import current_generation, publish, read_current, read_table, register_table, sql_over_views


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_readers_ignore_an_unfinished_generation(spark, scratch):
    table = f"{scratch}/t"
    first = publish(spark.range(5).toDF("x"), table)
    # A write that stopped part-way leaves files but no completion marker.
    spark.range(3).toDF("x").write.parquet(f"{table}/run-99999999T999999999999Z-unfinished")
    fs_marker = f"{table}/run-99999999T999999999999Z-unfinished/_SUCCESS"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(fs_marker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    assert current_generation(spark, table) == first
    assert read_current(spark, table).count() == 5


def test_register_table_is_repeatable(spark, scratch):
    a = publish(spark.range(2).toDF("x"), f"{scratch}/r")
    b = publish(spark.range(4).toDF("x"), f"{scratch}/r")
    register_table(spark, "spokes_test_table", a)
    assert spark.table("spokes_test_table").count() == 2
    register_table(spark, "spokes_test_table", b)
    assert spark.table("spokes_test_table").count() == 4


def test_build_warehouse_twice_gives_identical_tables(spark, sf_small, scratch):
    exports = RawExports(spark, sf_small)
    counts = {r["table_name"]: r["row_count"] for r in build_warehouse(spark, exports, scratch).collect()}
    assert set(counts) == set(PUBLISHED_TABLES)
    assert counts["dim_dates"] == 3288
    assert counts["dim_riders"] == exports.riders().count()
    assert counts["fact_payments"] == exports.payments().count()
    first = {name: _rows(spark.table(name)) for name in PUBLISHED_TABLES}
    build_warehouse(spark, exports, scratch)
    second = {name: _rows(spark.table(name)) for name in PUBLISHED_TABLES}
    assert first == second
    assert _rows(spark.table("fact_trips")) == _rows(jobs.Sources(spark, sf_small).trips())


def test_report_suite_reads_published_tables(spark, sf_small, scratch):
    build_warehouse(spark, RawExports(spark, sf_small), scratch)
    counts = {r["report_name"]: r["row_count"] for r in run_report_suite(spark, scratch).collect()}
    assert counts["ride_time_by_weekday"] == 7
    assert counts["ride_time_by_hour"] == 24
    assert counts["top_start_stations"] == 10
    wh = Warehouse(spark, scratch)
    stored = wh.read("reports", "ride_time_by_weekday")
    assert _rows(stored) == _rows(jobs.ride_time_by_weekday(spark, sf_small))
    assert counts["rider_month_economics"] == jobs.rider_month_economics(spark, sf_small).count()


def test_bronze_is_byte_for_byte(spark, sf_small, scratch):
    stored = jobs.bronze_trips(spark, sf_small, scratch)
    assert stored.schema == schemas.RAW_TRIPS
    assert _rows(stored) == _rows(RawExports(spark, sf_small).trips())


def test_partitioned_trips_prune_by_month(spark, sf_small, scratch):
    table = jobs.publish_trips_by_month(spark, sf_small, scratch)
    month = table.filter((F.col("start_year") == 2021) & (F.col("start_month") == 6))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "start_year" in plan
    expected = jobs.Sources(spark, sf_small).trips().filter(
        F.year(F.to_date("started_at")) * 100 + F.month(F.to_date("started_at")) == 202106
    )
    assert _rows(month.drop("start_year", "start_month")) == _rows(expected)


def test_merge_jobs_are_idempotent(spark, sf_small, scratch):
    ex = RawExports(spark, sf_small)
    once = jobs.merge_late_trips(spark, sf_small, scratch)
    again = merge_deliveries(once, ex.late_trips(), "trip_id", schemas.DELIVERED_AT)
    assert _rows(once) == _rows(again) == _rows(jobs.merge_late_trips(spark, sf_small, scratch))
    riders = jobs.upsert_rider_updates(spark, sf_small, scratch)
    riders_again = merge_deliveries(riders, ex.rider_updates(), "rider_id", schemas.UPDATED_AT)
    assert _rows(riders) == _rows(riders_again)


def test_merge_job_follows_its_own_export(spark, sf_small, odd, scratch):
    jobs.merge_late_trips(spark, sf_small, scratch)
    other = jobs.merge_late_trips(spark, odd, scratch)
    ex = RawExports(spark, odd)
    assert _rows(other) == _rows(merge_deliveries(ex.trips(), ex.late_trips(), "trip_id", schemas.DELIVERED_AT))


def test_sql_over_views_and_read_table(spark, scratch):
    path = publish(spark.range(6).toDF("x"), f"{scratch}/v")
    register_table(spark, "spokes_numbers", path)
    out = sql_over_views(spark, "SELECT count(*) AS n FROM evens", evens=read_table(spark, "spokes_numbers").filter("x % 2 = 0"))
    assert out.first()["n"] == 3


def test_rerun_after_a_stopped_build_gives_the_same_tables(spark, sf_small, scratch):
    exports = RawExports(spark, sf_small)
    build_warehouse(spark, exports, scratch)
    clean = {name: _rows(spark.table(name)) for name in PUBLISHED_TABLES}
    # A build that stopped while writing trips: part of a newer generation, no marker.
    partial = f"{Warehouse(spark, scratch).table_dir('gold', 'fact_trips')}/run-99999999T000000000000Z-stopped"
    jobs.Sources(spark, sf_small).trips().limit(10).write.parquet(partial)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{partial}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert _rows(Warehouse(spark, scratch).read("gold", "fact_trips")) == clean["fact_trips"]
    build_warehouse(spark, exports, scratch)
    assert {name: _rows(spark.table(name)) for name in PUBLISHED_TABLES} == clean


def test_register_table_replaces_a_temporary_view(spark, scratch):
    spark.range(1).createOrReplaceTempView("spokes_shadowed")
    path = publish(spark.range(3).toDF("x"), f"{scratch}/shadow")
    register_table(spark, "spokes_shadowed", path)
    assert spark.table("spokes_shadowed").count() == 3


def test_register_table_refuses_a_managed_table(spark, scratch):
    spark.range(2).write.saveAsTable("spokes_managed")
    path = publish(spark.range(3).toDF("id"), f"{scratch}/managed")
    with pytest.raises(ValueError, match="not replacing"):
        register_table(spark, "spokes_managed", path)
    assert spark.table("spokes_managed").count() == 2
