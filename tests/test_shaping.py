from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from starloom.operators import shaping
from starloom.schemas import BIGINT, TEXT, columns
from tests.support import create_df, ordered_rows

DECLARED_SCHEMA = columns(id=BIGINT, name=TEXT)


def test_conform_schema_selects_reorders_and_casts_columns(spark):
    df = create_df(spark, "name string, extra int, id string", [("x" * 50, 1, "7")])
    conformed_df = shaping.conform_schema(df, DECLARED_SCHEMA, text_width=50)
    assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert ordered_rows(conformed_df) == [(7, "x" * 50)]


def test_conform_schema_rejects_overlong_text_instead_of_truncating(spark):
    df = create_df(spark, DECLARED_SCHEMA, [(1, "x" * 51)])
    with pytest.raises(SparkRuntimeException, match="name is longer than 50"):
        shaping.conform_schema(df, DECLARED_SCHEMA, text_width=50).collect()


def test_audit_timestamp_preserves_wall_clock_time_in_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert ordered_rows(shaping.add_audit_column(spark.range(1), dst_gap_time)) == [
        (0, dst_gap_time)
    ]


def test_default_audit_timestamp_is_identical_for_all_rows(spark):
    timestamped_df = shaping.add_audit_column(spark.range(100, numPartitions=4))
    assert timestamped_df.dtypes[-1] == ("dwh_create_date", "timestamp_ntz")
    assert len({timestamp for _, timestamp in ordered_rows(timestamped_df)}) == 1


def test_drops_rows_with_any_null_key(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (1, None), (None, 1)])
    assert ordered_rows(shaping.drop_null_keys(df, ["a", "b"])) == [(1, 1)]


def test_select_and_rename_can_swap_column_names(spark):
    renamed_df = shaping.select_and_rename(
        create_df(spark, "a int, b int, c int", [(1, 2, 3)]), {"b": "a", "a": "b"}
    )
    assert renamed_df.first().asDict() == {"a": 2, "b": 1}
