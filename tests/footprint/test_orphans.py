from collections import Counter
from datetime import datetime

from starloom import schemas
from starloom.quality import jobs
from tests.support import get_executed_plan, rows, write_tables


def test_orphan_sales_are_relinked_without_sort(plain, tmp_path):
    arrival_time = datetime(2025, 1, 2)
    tables = {
        schemas.SALES: [("SO1", "p1", 1), ("SO2", "P1", 2), ("SO3", "P2", None)],
        schemas.CUSTOMERS: [(1,)],
        schemas.PRODUCTS: [(1, "AA-BB-P1")],
        schemas.CUSTOMER_INCREMENTS: [(2, *[None] * 6, arrival_time)],
    }
    orphans_df = jobs.relink_orphan_sales(plain, write_tables(tmp_path, tables))
    assert "Sort" not in get_executed_plan(orphans_df)
    assert rows(orphans_df) == Counter(
        [
            ("SO2", "P1", 2, True, False, arrival_time, None, True),
            ("SO3", "P2", None, False, True, None, None, False),
        ]
    )
