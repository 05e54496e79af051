from __future__ import annotations

import os
import shutil
from contextlib import contextmanager

import pytest

from quotelake.operators.skew import GROUP_LIMIT_SETTING
from quotelake.schemas import STAGING
from quotelake.session import build_session
from quotelake.storage.datasets import read_dataset
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Lake, Table
from tests.support import make_df, make_synthetic_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quotelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Run in-memory test data through the same codegen path as data read from files.
            "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample datasets"
    )


@pytest.fixture(scope="session", params=["built with odd rows", "sample dataset"])
def many_quotes(request, spark, data_root):
    if request.param == "sample dataset":
        return read_dataset(spark, f"{data_root}/sf0.1", "staged_quotes")
    return materialize(make_df(spark, STAGING, make_synthetic_market()), "market")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(params=["groups fit a task", "groups are split"])
def any_group_size(request, configure):
    """Run a test twice: with default settings, and with groups of more than three rows treated as skewed."""
    if request.param == "groups are split":
        configure(GROUP_LIMIT_SETTING, "3")


@pytest.fixture
def killed_during_swap(monkeypatch):
    """Return a context manager that crashes the named table's first overwrite after deleting the old partitions."""
    original_overwrite = Table._overwrite

    @contextmanager
    def simulate_crash(table_name):
        def drop_partitions_and_raise(table, rows, partitions):
            if not table.path.endswith(f"/{table_name}"):
                return original_overwrite(table, rows, partitions)
            for value in partitions:
                shutil.rmtree(
                    f"{table.path}/{table.partition}={value}", ignore_errors=True
                )
            raise RuntimeError("killed during the swap")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="killed during the swap"
        ):
            patch.setattr(Table, "_overwrite", drop_partitions_and_raise)
            yield

    return simulate_crash
