import pytest

from starloom.plans import merges
from starloom.schemas import SALES
from starloom.sources import warehouse as storage
from tests.support import get_executed_plan, create_df


@pytest.mark.parametrize("limit, is_shuffled", [(0, False), (2**20, True)])
def test_only_small_snapshots_are_shuffled_before_write(
    spark, warehouse, settings, watch, limit, is_shuffled
):
    settings({"spark.starloom.gatherSalesUpToBytes": str(limit)})
    written_dfs = watch(storage, "write_observed")
    merges.init_sales(
        warehouse,
        create_df(
            spark, SALES, [("SO1", "P1", 1, 20240105), ("SO2", "P1", 1, 20240205)]
        ),
    )
    assert ("Exchange" in get_executed_plan(written_dfs[0])) == is_shuffled
    assert warehouse.contents(merges.LIVE_SALES).partitions.keys() == {
        "202401",
        "202402",
    }
