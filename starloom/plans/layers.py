"""Unified access to the bronze, silver and gold tables, whether stored or derived on demand."""

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_literal
from starloom.operators.hashing import hint_shuffle_hash
from starloom.operators.joins import normalize_key
from starloom.operators.shaping import drop_null_keys, filter_without_pushdown
from starloom.plans.gold import (
    DIMENSIONS,
    SALES_COLUMN_MAP,
    fact_sales,
    denormalize_sales,
    with_surrogate_keys,
)
from starloom.plans.merges import read_live_tables
from starloom.plans.silver import clean_table, sales_with_repairs, silver_sales
from starloom.plans.star_sources import StarSources
from starloom.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.session import load_time
from starloom.sources.partitions import ORDER_MONTH, to_year_month
from starloom.sources.scratch import materialize
from starloom.sources.sizing import estimate_bytes
from starloom.sources.tables import read_source
from starloom.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")

# The last table committed by each layer's load. If it exists, the layer has been loaded.
_LAST_TABLES = {"bronze": CATEGORIES, "silver": CATEGORIES, "gold": FACT_SALES}


class Layers:
    """The bronze, silver and gold tables of one snapshot.

    Stored layers are read from storage and downstream layers are derived, so the same checks and reports run on
    both raw tables and a loaded warehouse. Derived dimensions and tables marked as shared are computed only once,
    even when requested from multiple threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str, str], DataFrame],
        stored: Collection[str],
        live_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.load_time = load_time(spark)
        self._read = read_table
        self._stored = stored
        self._merged = live_tables or {}
        self._shared: set[str] = set()
        self._computed: dict[str, DataFrame] = {}
        self._locks = {
            table: threading.Lock() for table in (*SILVER_SCHEMAS, *DIMENSIONS)
        }

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, through: str = "gold"
    ) -> "Layers":
        """Open the layers in `data_dir`, which is either a warehouse root or a directory of raw tables.

        For a warehouse, loaded layers up to and including `through` are read from storage. If the silver tables
        have changed since gold was published, gold is derived from them instead to keep the layers consistent.
        """
        warehouse = Warehouse(spark, data_dir)
        loaded_layers = [
            layer
            for layer in _get_layers_through(through)
            if warehouse.exists(f"{layer}.{_LAST_TABLES[layer]}")
        ]
        if not loaded_layers:
            return cls(
                spark,
                lambda _, table: read_source(spark, data_dir, table),
                stored=["bronze"],
            )
        return cls._of_warehouse(warehouse, loaded_layers, through)

    @classmethod
    def stored_in(cls, warehouse: Warehouse, through: str = "gold") -> "Layers":
        """Open a warehouse's layers, reading those up to and including `through` from storage."""
        return cls._of_warehouse(warehouse, _get_layers_through(through), through)

    @classmethod
    def published_in(cls, warehouse: Warehouse) -> "Layers":
        """Open only the last published gold layer, even if the silver tables have changed since."""
        publication = warehouse.publication("gold")
        return cls(
            warehouse.spark,
            lambda layer, table: warehouse.read(publication.tables[f"{layer}.{table}"]),
            ["gold"],
        )

    @classmethod
    def snapshot_for(
        cls, warehouse: Warehouse, data_dir: str, through: str = "gold"
    ) -> "Layers":
        """Open the base snapshot for incremental loads: the warehouse if it is loaded, otherwise `data_dir`."""
        is_loaded = warehouse.exists(f"bronze.{_LAST_TABLES['bronze']}")
        return cls.open(
            warehouse.spark, warehouse.root if is_loaded else data_dir, through
        )

    @classmethod
    def _of_warehouse(
        cls, warehouse: Warehouse, stored: Collection[str], through: str
    ) -> "Layers":
        publication = warehouse.publication("gold") if "gold" in stored else None
        if (
            publication
            and (sources := StarSources.current(warehouse)).is_complete
            and sources.label != publication.label
        ):
            stored = [layer for layer in stored if layer != "gold"]

        def read_table(layer: str, table: str) -> DataFrame:
            """Read a table. Gold reads are pinned to one publication, even if a newer one appears."""
            qualified_name = f"{layer}.{table}"
            return (
                warehouse.read(publication.tables[qualified_name])
                if publication and layer == "gold"
                else warehouse.table_scan(qualified_name)
            )

        layers = cls(warehouse.spark, read_table, stored)
        return layers if through == "bronze" else layers.with_merges_of(warehouse)

    def with_merges_of(self, warehouse: Warehouse) -> "Layers":
        """Return a copy in which the warehouse's live tables override the corresponding silver tables."""
        return Layers(self.spark, self._read, self._stored, read_live_tables(warehouse))

    def is_stored(self, layer: str) -> bool:
        """Return whether a layer is read from storage. Always true for bronze, which cannot be derived."""
        return layer == "bronze" or layer in self._stored

    def table(self, layer: str, table: str) -> DataFrame:
        """Return a table from any layer, without the load timestamp column."""
        if (stored_df := self._as_stored(layer, table)) is not None:
            schema_columns = (
                GOLD_SCHEMAS[table] if layer == "gold" else SILVER_SCHEMAS[table]
            ).names
            return stored_df.drop(
                LOAD_TIMESTAMP_COLUMN,
                *(name for name in stored_df.columns if name not in schema_columns),
            )
        if layer == "silver":
            if table in self._shared:
                return self._once(table, lambda: materialize(self._cleaned(table)))
            return self._cleaned(table)
        if dimension := DIMENSIONS.get(table):
            return self._once(
                table, lambda: dimension.numbered(*map(self.silver, dimension.sources))
            )
        sales_df, dimensions = self._sales_and(self.gold)
        return fact_sales(sales_df, dimensions[DIM_PRODUCTS], dimensions[DIM_CUSTOMERS])

    def bronze(self, table: str) -> DataFrame:
        return self.table("bronze", table)

    def silver(self, table: str) -> DataFrame:
        return self.table("silver", table)

    def gold(self, table: str) -> DataFrame:
        return self.table("gold", table)

    def sales_before(self, cutoff_date: date) -> DataFrame:
        """Return silver order lines dated before `cutoff_date`, with predicate pushdown for any storage layout."""
        stored_df = self._as_stored("silver", SALES)
        is_before_cutoff = F.col("sls_order_dt") < date_literal(cutoff_date)
        if stored_df is None:
            return filter_without_pushdown(
                silver_sales(
                    self.bronze(SALES).filter(f"sls_order_dt < {cutoff_date:%Y%m%d}")
                ),
                is_before_cutoff,
            )
        if ORDER_MONTH in stored_df.columns:
            stored_df = stored_df.filter(
                F.col(ORDER_MONTH) <= to_year_month(date_literal(cutoff_date))
            )
        return stored_df.filter(is_before_cutoff).select(*BRONZE_SCHEMAS[SALES].names)

    def sales_with_repairs(self) -> DataFrame:
        """Return silver order lines, including merged increments, with their raw amounts and repair flags."""
        return (
            self._merged[SALES]
            if SALES in self._merged
            else sales_with_repairs(self.bronze(SALES))
        )

    def sales_bytes(self) -> int:
        """Estimate the size in bytes of the underlying sales files."""
        return estimate_bytes(self._as_stored("silver", SALES) or self.bronze(SALES))

    def share(self, *tables: str) -> None:
        """Mark silver tables or dimensions for reuse across multiple jobs."""
        self._shared.update(tables)

    def members(self, table: str) -> DataFrame:
        """Return a dimension's rows without surrogate keys, which avoids the global sort for a derived dimension."""
        dimension = DIMENSIONS[table]
        if self.is_stored("gold") or table in self._shared:
            return self.gold(table).drop(dimension.surrogate_key)
        return dimension.members(*map(self.silver, dimension.sources))

    def lookup_table(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Return a dimension's natural key and any of `columns` it contains, as a scan with size statistics."""
        dimension = DIMENSIONS[table]
        selected_columns = [
            name
            for name in GOLD_SCHEMAS[table].names
            if name in (dimension.natural_key, *columns)
        ]
        if self.is_stored("gold") or dimension.surrogate_key in selected_columns:
            return self.gold(table).select(*selected_columns)
        return materialize(self.members(table).select(*selected_columns))

    def mart(self, *columns: str) -> DataFrame:
        """Return the fact rows with `order_year` and the requested dimension columns.

        Surrogate keys count as dimension columns here. A derived dimension is assigned surrogate keys only if its
        key is requested, and a stored dimension is joined only if one of its other columns is requested.
        """
        if self.is_stored("gold"):
            mart_df = self.gold(FACT_SALES)
            # Join customers first. Products are smaller, so their columns avoid a shuffle as long as they are broadcast.
            for table, dimension in reversed(DIMENSIONS.items()):
                join_key = dimension.surrogate_key
                if attributes := [
                    name
                    for name in GOLD_SCHEMAS[table].names
                    if name in columns and name != join_key
                ]:
                    mart_df = mart_df.join(
                        hint_shuffle_hash(
                            self.gold(table).select(join_key, *attributes)
                        ),
                        join_key,
                        "left",
                    )
        else:
            sales_df, dimensions = self._sales_and(
                partial(self.lookup_table, columns=columns)
            )
            mart_df = denormalize_sales(
                sales_df, dimensions[DIM_PRODUCTS], dimensions[DIM_CUSTOMERS]
            )
        return mart_df.select(
            *SALES_COLUMN_MAP.values(),
            F.year("order_date").alias("order_year"),
            *columns,
        )

    def sales_by_member(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return the order lines and a dimension, each with a `member` join key column.

        The join key is the surrogate key when gold is stored. When gold is derived it is the natural key, so a
        report can aggregate the order lines first and join the dimension to the totals only.
        """
        dimension = DIMENSIONS[table]
        if self.is_stored("gold"):
            lines_df = self.gold(FACT_SALES)
            dimension_df = self.gold(table)
            fact_key = dimension_key = dimension.surrogate_key
        else:
            sales_df, dimensions = self._sales_and(self.gold)
            dimension_df = dimensions.pop(table)
            lines_df = with_surrogate_keys(sales_df, dimensions)
            fact_key = dimension.sales_key
            dimension_key = dimension.natural_key
        return (
            drop_null_keys(lines_df, [fact_key]).withColumn(
                "member", normalize_key(lines_df, fact_key)
            ),
            dimension_df.withColumn(
                "member", normalize_key(dimension_df, dimension_key)
            ),
        )

    def _sales_and(
        self, prepare_dimension: Callable[[str], DataFrame]
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return silver sales and the result of `prepare_dimension` for each dimension, computed concurrently."""
        tasks = {table: partial(prepare_dimension, table) for table in DIMENSIONS}
        results = run_concurrently(
            self.spark, {**tasks, SALES: partial(self.silver, SALES)}
        )
        return results.pop(SALES), results

    def _as_stored(self, layer: str, table: str) -> DataFrame | None:
        if layer == "silver" and table in self._merged:
            return self._merged[table]
        return self._read(layer, table) if self.is_stored(layer) else None

    def _cleaned(self, table: str) -> DataFrame:
        return clean_table(table, self.bronze(table), self.load_time)

    def _once(self, table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[table]:
            if table not in self._computed:
                self._computed[table] = compute()
        return self._computed[table]


def _get_layers_through(last_layer: str) -> Sequence[str]:
    return LAYERS[: LAYERS.index(last_layer) + 1]
