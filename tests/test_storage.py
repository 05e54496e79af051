"""Tests for lake tables, scratch storage and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from quotelake.session import use_default_setting, run_concurrently
from quotelake.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from quotelake.storage.tables import Table
from tests.support import DAY, day, make_df, list_data_files, values

SCHEMA = {"id": "bigint", "base_date": "date", "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, "base_date")


def get_input_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_table_is_empty_until_rows_are_written(spark, table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert (
        table.append(make_df(spark, SCHEMA, []))
        == table.replace(make_df(spark, SCHEMA, []))
        == (0, [])
    )
    assert (
        table.read().isEmpty()
        and table.read([DAY]).isEmpty()
        and table.read([]).isEmpty()
    )


def test_replace_overwrites_only_specified_or_written_partitions(
    spark, table, tmp_path
):
    write_result = table.append(
        make_df(
            spark, SCHEMA, [(number, day(number % 3), "old") for number in range(6)]
        )
    )
    assert (write_result.row_count, sorted(write_result.partitions)) == (
        6,
        [DAY, day(1), day(2)],
    )
    files_before = list_data_files(tmp_path / "table" / f"base_date={DAY}")
    assert table.replace(
        make_df(spark, SCHEMA, [(9, day(1), None)]), [day(1), day(2)]
    ) == (1, [day(1)])
    assert values(table.read()) == [(0, DAY, "old"), (3, DAY, "old"), (9, day(1), None)]
    assert list_data_files(tmp_path / "table" / f"base_date={DAY}") == files_before
    assert values(table.read([day(1), day(2), day(7)]), "id") == [9]
    assert all(str(DAY) in path for path in table.read([DAY]).inputFiles())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, DAY, "old"), (2, day(1), "old")]))
    failing_df = table.read().selectExpr(
        "id", "base_date", "IF(id = 2, raise_error('lost task'), 'new') AS note"
    )
    with pytest.raises(PySparkException, match="lost task"):
        table.replace(failing_df, clustered=True)
    assert values(table.read(), "note") == ["old", "old"]


def test_upsert_into_bucket_partitions_is_idempotent(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, "bucket", derived_from="pmod(id, 2)"
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, DAY, "old"), (2, DAY, "old"), (3, DAY, "old")]),
        ["id"],
    )
    for _ in range(2):
        assert table.upsert(
            make_df(spark, SCHEMA, [(3, DAY, "new"), (5, DAY, "new")]), ["id"]
        ) == (3, [1])
        assert values(table.read(), "id", "note") == [
            (1, "old"),
            (2, "old"),
            (3, "new"),
            (5, "new"),
        ]


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    unscoped_dir = get_input_folder(materialize(spark.range(3), "lasting"))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_input_folder(materialize(spark.range(3), "passing"))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_scope_retains_tables_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        materialized_df = materialize(spark.range(3), "evidence")
        raise ZeroDivisionError
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(
        get_checkpoint_root(make_stub_session("local[2]")).removeprefix("file://")
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(make_stub_session("yarn"))


def test_default_setting_respects_session_config_and_reverts_on_exit(spark):
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    configured_key = "spark.sql.shuffle.partitions"
    with use_default_setting(spark, unset_key, 7), use_default_setting(
        spark, configured_key, 7
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("7", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
