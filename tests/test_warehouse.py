"""Tests for warehouse commits, history appends and table replacement."""

from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from countyworks import scratch
from countyworks.concurrency import map_concurrently
from countyworks.filesystem import Folder
from countyworks.plans import derived
from countyworks.plans.case_history import append_required_columns
from countyworks.plans.incidence import daily_new_cases
from countyworks.sinks.history import append_history, append_complete_loads
from countyworks.sinks.replacement import replace_table, materialize_query
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import read_table
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import at

EVENTS = Table("events", "id bigint")
LATEST = Table("latest", "id bigint", WriteMode.REPLACE)
PARTITIONED = Table(
    "parts", "id bigint, part string", WriteMode.REPLACE_PARTITIONS, "part"
)


def test_commit_is_idempotent_per_label(spark, warehouse):
    for label in ("first", "first", "second"):
        warehouse.commit({EVENTS: spark.range(2)}, label)
    assert warehouse.read(EVENTS).count() == 4
    assert warehouse.read(EVENTS, labels=["second"]).count() == 2
    assert spark.read.parquet(warehouse.folder.resolve("events")).count() == 4
    with pytest.raises(ValueError, match="label"):
        warehouse.commit({EVENTS: spark.range(2)}, "../elsewhere")


def test_failed_write_aborts_entire_commit(spark, warehouse):
    warehouse.commit({LATEST: spark.range(1)})
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.commit({EVENTS: spark.range(5), LATEST: failing_df})
    assert (tuples(warehouse.read(EVENTS)), tuples(warehouse.read(LATEST))) == (
        [],
        [(0,)],
    )


@pytest.mark.parametrize("n_moves", range(4))
def test_commit_is_atomic_when_interrupted_at_any_rename(
    spark, warehouse, monkeypatch, n_moves
):
    original_move = Folder.move
    allowed_moves = iter(range(n_moves))

    def move_until_interrupted(self, source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(self, source, target)

    writes = {EVENTS: spark.range(3), LATEST: spark.range(3)}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_until_interrupted)
        warehouse.commit(writes, "load")

    reopened = Warehouse(spark, warehouse.folder.location)
    assert [reopened.read(table).count() for table in writes] == (
        [3, 3] if n_moves else [0, 0]
    )
    reopened.commit(writes, "load")
    assert [reopened.read(table).count() for table in writes] == [3, 3]


def test_concurrent_jobs_recover_pending_commits(spark, warehouse):
    root = Path(warehouse.folder.location.removeprefix("file:"))
    labels = [f"load-{index}" for index in range(60)]
    for label in labels:
        for position, name in enumerate(("events", "others")):
            (root / f"_ready/{label}/{name}/rows").mkdir(parents=True)
            (
                root / f"_ready/{label}/_manifest/{position:06d}.{name}.batch={label}"
            ).mkdir(parents=True)

    map_concurrently(spark, lambda _: Warehouse(spark, str(root)), range(8))
    assert all(map(warehouse.is_committed, labels))
    for name in ("events", "others"):
        assert sorted((root / name).glob("*/*")) == sorted(
            root / f"{name}/batch={label}/rows" for label in labels
        )


def test_derived_jobs_run_concurrently(spark, small_location, warehouse):
    root = warehouse.folder.location
    jobs = [derived.deaths_with_facilities, derived.deaths_with_facilities_literal]
    counts = map_concurrently(
        spark,
        lambda job: job(spark, small_location, Warehouse(spark, root)).count(),
        jobs,
    )
    tables = derived.DEATHS_WITH_FACILITIES, derived.LEGACY_DEATHS_WITH_FACILITIES
    assert (
        all(counts)
        and [Warehouse(spark, root).read(table).count() for table in tables] == counts
    )


def test_concurrent_replacements_are_atomic(spark, warehouse, monkeypatch):
    original_move = Folder.move
    barrier = Barrier(4, timeout=120)
    other = Table("other", "id bigint", WriteMode.REPLACE)

    def move_with_barrier(self, source, target):
        if target.startswith("_ready/"):
            barrier.wait()
        original_move(self, source, target)

    def commit_replacement(writer_id):
        df = spark.range(writer_id, writer_id + 1)
        Warehouse(spark, warehouse.folder.location).commit(
            {LATEST: df, other: df, EVENTS: df}
        )

    warehouse.commit({other: spark.range(9)})
    monkeypatch.setattr(Folder, "move", move_with_barrier)
    map_concurrently(spark, commit_replacement, range(4))
    reopened = Warehouse(spark, warehouse.folder.location)
    assert len(tuples(reopened.read(LATEST))) == 1 and tuples(
        reopened.read(LATEST)
    ) == tuples(reopened.read(other))
    assert reopened.read(EVENTS).count() == 4 and not reopened.folder.children("_ready")


def test_stuck_commit_blocks_only_its_own_tables(spark, warehouse):
    warehouse.folder.create("events/batch=stuck/in-the-way")
    with pytest.raises(OSError, match="cannot move"):
        warehouse.commit({LATEST: spark.range(1), EVENTS: spark.range(1)}, "stuck")
    reopened = Warehouse(spark, warehouse.folder.location)
    other = Table("other")
    reopened.commit({other: spark.range(2)})
    assert reopened.read(other).count() == 2
    with pytest.raises(OSError, match="cannot move"):
        reopened.read(LATEST)


def test_staged_rows_are_committed_without_copying(spark, warehouse):
    with warehouse.staged(EVENTS, spark.range(3)) as staged:
        staged_files = {Path(file).name for file in staged.rows.inputFiles()}
        assert (staged.rows.count(), warehouse.has(EVENTS)) == (3, False)
        warehouse.commit({EVENTS: staged})
    assert {
        Path(file).name for file in warehouse.read(EVENTS).inputFiles()
    } == staged_files


def test_only_written_partitions_are_replaced(spark, warehouse):
    def commit_rows(*rows):
        warehouse.commit(
            {PARTITIONED: spark.createDataFrame(list(rows), PARTITIONED.columns)}
        )

    commit_rows((1, "01"), (2, "02"))
    snapshot_df = warehouse.read(PARTITIONED)
    commit_rows((3, "02"), (4, "03"))
    commit_rows()
    assert tuples(warehouse.read(PARTITIONED)) == [(1, "01"), (3, "02"), (4, "03")]
    assert tuples(snapshot_df) == [(1, "01"), (2, "02")]
    assert warehouse.superseded(PARTITIONED) == []
    commit_rows((5, "01"))
    superseded_versions = [
        Path(version).name.partition("-")[0]
        for version in warehouse.superseded(PARTITIONED)
    ]
    assert superseded_versions == ["version=000000001", "version=000000003"]


def test_history_keeps_every_load_and_enforces_declared_schema(spark, warehouse):
    df = spark.createDataFrame(
        [("5", "01", ["a", "a"])], "count string, code string, tags array<string>"
    )
    columns = {"code": "string", "count": "bigint", "tags": "array<string>"}
    for minutes in (59, 60):
        table = append_history(
            warehouse, "counts", df, columns, loaded_at=at(minutes), by_hour=True
        )
    assert tuples(warehouse.read(table)) == [
        ("01", 5, ["a", "a"], at(59), "2020100500"),
        ("01", 5, ["a", "a"], at(60), "2020100501"),
    ]
    with pytest.raises(ValueError, match="declared"):
        append_history(warehouse, "counts", df.drop("tags"), columns, by_hour=True)
    with pytest.raises(ValueError, match="stored as"):
        append_history(
            warehouse, "counts", df, columns | {"count": "double"}, by_hour=True
        )
    with pytest.raises(ValueError, match="partitioned"):
        append_history(warehouse, "counts", df, columns)


def test_inferred_schema_is_enforced_on_later_loads(spark, warehouse):
    def append_row(*values, **options):
        df = spark.createDataFrame([values], "code string, count string, rate string")
        return append_history(warehouse, "detected", df, **options)

    append_row("01", "5", "1.5")
    table = append_row("48", None, "2")
    assert tuples(warehouse.read(table).drop("ingestion_time")) == [
        ("01", 5, 1.5),
        ("48", None, 2.0),
    ]
    with pytest.raises(
        PySparkException, match="count has a value that is not bigint: 1.5"
    ):
        append_row("48", "1.5", "2")
    with pytest.raises(PySparkException, match="code is required"):
        append_row(None, "1", "2", required=["code"])
    assert warehouse.read(table).count() == 2


def test_history_type_inference_handles_timestamps_number_formats_and_null_markers(
    spark, warehouse
):
    rows = [("2020-10-05 01:02:00", ".5", "+3", "n/a"), ("null", "n/a", "NULL", "x")]
    table = append_history(
        warehouse,
        "spelled",
        spark.createDataFrame(rows, ["seen", "rate", "count", "note"]),
    )
    assert tuples(warehouse.read(table).drop("ingestion_time")) == [
        (None, None, None, "x"),
        (at(62), 0.5, 3, "n/a"),
    ]


def test_missing_required_value_quarantines_entire_load(spark, warehouse):
    schema = "ingestion_time timestamp, note string, name string"
    df = spark.createDataFrame(
        [(at(0), None, ""), (at(1), "x", "a"), (at(1), "y", None)], schema
    )
    columns = {"name": "string", "note": "string"}
    for _ in range(2):
        load_log_df = append_complete_loads(warehouse, "named", df, columns, ["name"])
    assert tuples(load_log_df) == [
        (at(0), 1, 0, [], True),
        (at(1), 2, 1, ["name"], False),
    ]
    assert tuples(warehouse.read(Table("named"))) == [("", None, at(0))]
    assert tuples(warehouse.read(Table("named_quarantine"))) == [
        (None, "y", at(1)),
        ("a", "x", at(1)),
    ]
    with pytest.raises(ValueError, match="declared"):
        append_complete_loads(
            warehouse, "named", df.withColumn("extra", lit(1)), columns, ["name"]
        )


@pytest.mark.parametrize("columns", ["* EXCEPT (deaths)", "*, 1 AS tests"])
def test_case_loads_with_missing_or_extra_columns_are_rejected(
    spark, small_location, tmp_path, columns
):
    reports_df = read_table(spark, small_location, "case_reports")
    reports_df.selectExpr(columns.split(",")).write.parquet(
        f"{tmp_path}/case_reports.parquet"
    )
    with pytest.raises(ValueError, match="declared"):
        append_required_columns(spark, str(tmp_path))


def test_table_replacement_overwrites_rows_and_schema(spark, warehouse):
    replace_table(warehouse, "totals", spark.range(3))
    stored_df = materialize_query(
        warehouse,
        "totals",
        "SELECT sum(id) AS total FROM {numbers}",
        numbers=spark.range(4),
    )
    assert (stored_df.columns, tuples(stored_df)) == (["total"], [(6,)])
    assert ("derived-table", "yes") in tuples(
        spark.sql(f"SHOW TBLPROPERTIES {warehouse.database}.totals")
    )


def test_catalog_tables_reflect_every_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), "followed")
    tables = [
        EVENTS,
        LATEST,
        PARTITIONED,
        Table("hours", PARTITIONED.columns, partition_by="part"),
    ]
    for rows in ([], [(1, "01"), (2, "a:b")], [(3, "a:b"), (4, None)]):
        warehouse.commit(
            dict.fromkeys(tables, spark.createDataFrame(rows, PARTITIONED.columns))
        )
        for table in tables:
            assert_same_rows(
                spark.table(f"followed.{table.name}").drop("batch"),
                warehouse.read(table),
            )
    assert tuples(spark.sql("SELECT id FROM followed.parts WHERE part = 'a:b'")) == [
        (3,)
    ]


def test_jobs_can_read_input_from_catalog(spark, small_location, warehouse):
    replace_table(
        warehouse, "case_reports", read_table(spark, small_location, "case_reports")
    )
    assert_same_rows(
        daily_new_cases(spark, f"catalog:{warehouse.database}"),
        daily_new_cases(spark, small_location),
    )


def test_scratch_files_are_written_to_checkpoint_folder(spark):
    checkpoint_dir = Path(Folder(spark, scratch.get_checkpoint_folder(spark)).location)
    assert all(
        Path(file).is_relative_to(checkpoint_dir)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        folders = [
            Folder(spark, path)
            for path in map_concurrently(spark, scratch.scratch_folder, [spark, spark])
        ]
        assert all(folder.exists("") for folder in folders)
    assert not any(folder.exists("") for folder in folders)
    assert existing_df.count() == scratch.materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
