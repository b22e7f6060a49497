"""Tests for table storage and atomic writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cartoncast import Warehouse
from cartoncast.errors import StorageError
from cartoncast.sources.catalog import build_table_ddl
from cartoncast.sources.files import Location
from cartoncast.sources.scratch import materialize, materialized, create_scratch_folder
from tests.support import day, forecast, make_df, collect_tuples, week

LABELS_SCHEMA = "sku string, sku_description string"


def test_rerun_overwrites_only_matching_vintage_partition(spark, warehouse):
    table = warehouse["forecast_vintages"]
    initial_rows = [forecast(), forecast(forecast_week_start=week(2))]
    initial_rows += [forecast(model_name="b"), forecast(forecast_run_date=day(1))]
    table.replace_partitions(make_df(spark, "forecast_vintages", initial_rows))
    other_partitions = [("b", str(day(7))), ("outside", str(day(1)))]
    other_files = sorted(table.read(other_partitions).inputFiles())

    table.replace_partitions(
        make_df(spark, "forecast_vintages", [forecast(forecast_value=1.0)])
    )
    table.replace_partitions(make_df(spark, "forecast_vintages", []))
    stored_rows = collect_tuples(
        table.read(), "model_name", "forecast_run_date", "forecast_value"
    )
    assert stored_rows == [
        ("b", day(7), 10.0),
        ("outside", day(1), 10.0),
        ("outside", day(7), 1.0),
    ]
    assert sorted(table.read(other_partitions).inputFiles()) == other_files
    assert [Path(folder).parts[-2:] for folder in table.unused_folders()] == [
        ("model=outside", f"run={day(7)}")
    ]


def test_supports_arbitrary_partition_values_and_paths(spark, tmp_path):
    names = [
        "",
        "007",
        "7",
        "a/b=c",
        "50% [x]{y}*",
        "it's é",
        "_hidden",
        "x" * 300,
        "x" * 301,
        "a\n",
        "a\0",
        "a,b",
    ]
    warehouse = Warehouse(spark, tmp_path / "it's out [1]")
    table = warehouse["forecast_vintages"]
    labels = warehouse["sku_labels"]
    df = make_df(
        spark, "forecast_vintages", [forecast(model_name=name) for name in names]
    )
    table.replace_partitions(df)
    assert table.partitions() == sorted(table.partitions_of(df)) and len(
        table.partitions()
    ) == len(names)
    assert collect_tuples(table.read(), "model_name") == [
        (name,) for name in sorted(names)
    ]

    labels.replace(make_df(spark, LABELS_SCHEMA, [("A", "a")]))
    warehouse.catalog.publish(
        [
            build_table_ddl(table),
            build_table_ddl(labels),
            build_table_ddl(table, "nothing", []),
        ]
    )
    new_session = spark.newSession()
    Warehouse(new_session, warehouse.root).catalog.register()
    assert (
        collect_tuples(new_session.table("forecast_vintages")) == collect_tuples(df)
        and new_session.table("sku_labels").count() == 1
    )
    assert (
        new_session.table("nothing").dtypes == df.dtypes
        and new_session.table("nothing").isEmpty()
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse["sku_labels"]
    table.replace(make_df(spark, LABELS_SCHEMA, [("A", "old")]))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "string(id) AS sku",
        "if(id = 99, raise_error('lost'), 'new') AS sku_description",
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [("A", "old")]


def test_replace_where_rewrites_only_folders_with_matching_rows(spark, warehouse):
    table = warehouse["stock_history"]
    schema = "snapshot_date date, sku string, origin string"
    initial_files = table.replace(
        make_df(spark, schema, [(day(0), "old"), (day(1), "old")])
    ).inputFiles()

    def replace_day(n, sku):
        df = make_df(spark, schema, [(day(n), sku)])
        table.replace_where(
            df, f"snapshot_date = '{day(n)}'", within=table.partitions_of(df)
        )

    for n, sku in [(2, "first"), (2, "rerun"), (40, "next month")]:
        replace_day(n, sku)
    assert set(initial_files) < set(table.read().inputFiles())
    replace_day(0, "new")
    assert collect_tuples(table.read(), "snapshot_date", "sku") == [
        (day(0), "new"),
        (day(1), "old"),
        (day(2), "rerun"),
        (day(40), "next month"),
    ]


def test_upsert_replaces_rows_by_key(spark, warehouse):
    table = warehouse["sku_labels"]
    before_df = table.upsert(
        make_df(spark, LABELS_SCHEMA, [("A", "old"), ("B", "old")])
    )
    table.upsert(make_df(spark, LABELS_SCHEMA, [("B", None), ("C", "new")]))
    assert collect_tuples(table.read()) == [("A", "old"), ("B", None), ("C", "new")]
    assert collect_tuples(before_df) == [("A", "old"), ("B", "old")]


def test_release_deletes_only_superseded_unpublished_versions_from_current_run(
    spark, warehouse
):
    def write_version(target: Warehouse, description: str) -> Path:
        file, *_ = (
            target["sku_labels"]
            .replace(make_df(spark, LABELS_SCHEMA, [("A", description)]))
            .inputFiles()
        )
        return Path(file.removeprefix("file://")).parent

    earlier_run = write_version(Warehouse(spark, warehouse.root), "earlier run")
    superseded = write_version(warehouse, "superseded")
    published = write_version(warehouse, "published")
    warehouse.catalog.publish([build_table_ddl(warehouse["sku_labels"])])
    current = write_version(warehouse, "live")
    assert set(map(Path, warehouse.unused_folders())) == {earlier_run, superseded}
    warehouse.release_superseded()
    assert [
        folder.exists() for folder in (earlier_run, superseded, published, current)
    ] == [True, False, True, True]


def test_later_run_lists_superseded_versions_for_all_table_types(spark, warehouse):
    cover_table = warehouse.for_day("live_stock_cover", day(3))
    df = make_df(spark, LABELS_SCHEMA, [("A", "a")])
    superseded = set()
    for table in (
        cover_table,
        warehouse.models("trend"),
        warehouse.report("labels"),
        warehouse.violations("sku_labels"),
    ):
        table.replace(df)
        superseded |= {
            f"{table.path}/{folder}" for folder in table.last_commit().folders
        }
        table.replace(df)
    assert set(Warehouse(spark, warehouse.root).unused_folders()) == superseded


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    table = warehouse["weekly_demand"]
    table.replace(
        make_df(
            spark, "sku string, week_start date", [("A", week(n)) for n in (0, 4, 5, 9)]
        )
    )
    february_df = table.read_months(week(5), week(6))
    assert {Path(file).parent.name for file in february_df.inputFiles()} == {
        "month=2025-02-01"
    }
    assert collect_tuples(table.read_months(week(5)), "week_start") == [
        (week(4),),
        (week(5),),
        (week(9),),
    ]


def test_table_and_column_descriptions_are_persisted(spark, warehouse):
    table = warehouse["sku_labels"]
    files = table.replace(make_df(spark, LABELS_SCHEMA, [("A", "a")])).inputFiles()
    assert table.last_commit().description == table.spec.description
    assert all(field.metadata["comment"] for field in spark.read.parquet(*files).schema)
    assert warehouse.register_views() == ["sku_labels"]
    assert all(row.comment for row in spark.sql("DESCRIBE sku_labels").collect())


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(StorageError):
        warehouse["sku_labels"].read()


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit = Location(spark, str(tmp_path / "1.json"))
    commit.create_text("first")
    with pytest.raises(StorageError):
        commit.create_text("second")
    assert commit.read_text() == "first"


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).root.startswith(f"{checkpoint_dir}/")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    with materialized(spark, spark.range(3), "short-lived") as df:
        assert df.count() == 3
    assert not list(Path(checkpoint_dir).glob("short-lived*"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
