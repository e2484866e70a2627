from pyspark.sql import functions as F

from starloom.llm.documents import join_skewed_groups
from tests.support import rows


def test_skewed_join_key_is_distributed_across_tasks(spark, settings, as_on_a_cluster):
    settings({"spark.sql.shuffle.partitions": "16"})
    members_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS key"
    )
    groups_df = (
        members_df.filter("key < 2000")
        .groupBy("key")
        .agg(F.count("*").alias("members"))
    )
    joined_df = join_skewed_groups(members_df, groups_df, ["key"], rows_per_task=50)
    assert rows(joined_df) == rows(members_df.join(groups_df, "key", "left"))
    key_partition_counts = rows(joined_df.select("key", F.spark_partition_id()))
    assert (
        max(count for (key, _), count in key_partition_counts.items() if key == 0) < 300
    )
