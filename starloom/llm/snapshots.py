"""Immutable snapshots of the distinct texts seen so far, against which later batches are deduplicated.

A snapshot is a directory with two Parquet tables. `texts` holds every stored text for each digest, for exact matching.
`filters` holds the digests as binary fuse filters, one per shard of bounded size, and is written last.
"""

from dataclasses import asdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.fuse_filter import FuseFilter
from starloom.sources.tables import write_observed

DIGESTS_PER_FILTER = 2**16
DIGESTS_PER_PROBE = 2**20

_TEXTS_SCHEMA = "digest bigint, text_sha256 string, doc_id bigint, text string"
_FILTERS_SCHEMA = (
    "shard bigint, shards bigint, seed bigint, segment_length bigint, slots binary"
)


class Snapshot:
    def __init__(self, spark: SparkSession, path: str):
        self.texts = spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts")
        self.filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")

    @classmethod
    def write(
        cls, texts: DataFrame, path: str, digests_per_filter: int = DIGESTS_PER_FILTER
    ) -> "Snapshot":
        """Write distinct texts, with their `digest`, `text_sha256` and `doc_id`, to a new snapshot directory."""
        spark = texts.sparkSession
        snapshot_texts = texts.select("digest", "text_sha256", "doc_id", "text")
        num_rows = write_observed(
            snapshot_texts, f"{path}/texts", {"rows": F.count("*")}
        )["rows"]
        num_shards = max(1, ceil(num_rows / digests_per_filter))

        def build_filter(key: tuple, digests: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
            return pa.Table.from_pylist(
                [{"shard": key[0].as_py(), "shards": num_shards, **asdict(fuse_filter)}]
            )

        digests = spark.read.schema("digest bigint").parquet(f"{path}/texts")
        by_shard = digests.withColumn(
            "shard", F.pmod("digest", F.lit(num_shards))
        ).groupBy("shard")
        by_shard.applyInArrow(build_filter, _FILTERS_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        return cls(spark, path)

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Filter about `count` distinct `digest` values to those that may be in the snapshot, with no false negatives.

        Digests are cogrouped with their shard's filter, so no filter is broadcast. If a batch is much larger than the
        snapshot, each filter is replicated across as many tasks as its digests need.
        """
        if (first_filter := self.filters.select("shards").first()) is None:
            return digests.select("digest").limit(0)
        num_shards = first_filter["shards"]
        num_replicas = max(1, ceil(count / num_shards / DIGESTS_PER_PROBE))
        probes = digests.select(
            "digest",
            F.pmod("digest", F.lit(num_shards)).alias("shard"),
            F.pmod(F.hash("digest"), F.lit(num_replicas)).alias("copy"),
        )
        filters = self.filters.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest bigint")


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    digests = probes.select(["digest"])
    if not filters.num_rows:
        return digests.slice(0, 0)
    [filter_fields] = filters.select(["seed", "segment_length", "slots"]).to_pylist()
    return digests.filter(
        FuseFilter(**filter_fields).may_contain(digests["digest"].to_numpy())
    )
