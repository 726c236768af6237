"""Tests for named connections, cached aggregates and the shared workspace."""

from types import SimpleNamespace

import pytest

from millrace.jobs.retail.aggregates import save_and_cache_table
from millrace.jobs.retail.queries import cached_order_summary
from millrace.workspace import scratch_folder, unique_name
from tests.helpers import get_physical_plan, records, write_table


def test_saved_aggregate_is_not_recomputed_from_source(spark, tmp_path):
    table_name = unique_name("served")
    save_and_cache_table(
        spark.range(10).groupBy().count(), table_name, str(tmp_path / "served")
    )
    assert spark.catalog.isCached(table_name)
    spark.catalog.uncacheTable(table_name)
    assert records(spark.table(table_name)) == [(10,)]
    assert "Range" not in get_physical_plan(spark.table(table_name))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(unconfigured_spark, "x")
