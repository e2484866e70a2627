"""Lineage of the star schema: the source table versions it was built from, stored as its publication label."""

import json
from dataclasses import asdict, dataclass

from starloom.plans import merges
from starloom.schemas import SALES, SILVER_SCHEMAS
from starloom.sources.partitions import parse_partition_value
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StarSources:
    """The directory of the latest write to each source table and to each month partition of the live sales table."""

    writes: dict[str, str | None]
    sales_months: dict[str, str]

    @classmethod
    def current(cls, warehouse: Warehouse) -> "StarSources":
        live_tables = merges.get_live_table_names(warehouse)

        def get_latest_write_dir(table: str) -> str | None:
            candidate_names = (
                [live_tables[table]]
                if table in live_tables
                else [f"silver.{table}", f"bronze.{table}"]
            )
            return next(
                (
                    version.tables[name].folder
                    for name in candidate_names
                    if (version := warehouse.version(name))
                ),
                None,
            )

        sales_partitions = (
            warehouse.contents(live_tables[SALES]).partitions
            if SALES in live_tables
            else {}
        )
        return cls(
            {table: get_latest_write_dir(table) for table in SILVER_SCHEMAS},
            sales_partitions,
        )

    @classmethod
    def published(cls, warehouse: Warehouse) -> "StarSources | None":
        publication = warehouse.publication("gold")
        return cls(**json.loads(publication.label)) if publication else None

    @property
    def label(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @property
    def is_complete(self) -> bool:
        """Whether the warehouse contains every source table of the star schema."""
        return all(self.writes.values())

    def months_changed_since(self, previous: "StarSources") -> set[int | None]:
        return {
            parse_partition_value(month)
            for month, _ in self.sales_months.items() ^ previous.sales_months.items()
        }
