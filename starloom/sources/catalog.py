"""Catalog tables and views that let SQL users query the warehouse by name."""

import hashlib
import threading
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starloom.sources.history import Contents
from starloom.sources.partitions import NULL_PARTITION

_LAYOUT_PROPERTY = "starloom.layout"
_WRITE_PROPERTY = "starloom.write"

_locks: dict[str, threading.Lock] = {}


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a session-scoped temporary view, queryable by its unqualified name."""
    df.createOrReplaceTempView(name)


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create a catalog namespace if it doesn't exist."""
    with _get_lock(namespace):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(folder)}"
        )


def point_table(
    spark: SparkSession, name: str, contents: Contents, previous: Contents | None = None
) -> None:
    """Create or update the external table `name` to point to `contents`. Data files are never modified.

    If the table points to `previous` and only gains partitions, as with each streaming batch, only those are added.
    """
    with _get_lock(name):
        if not spark.catalog.tableExists(name):
            _create_table(spark, name, contents)
            return
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if (
            _LAYOUT_PROPERTY not in properties
            or spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not a warehouse table")

        same_layout = properties[_LAYOUT_PROPERTY] == _compute_layout_fingerprint(
            contents
        )
        if same_layout and not contents.partition_by:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_literal(contents.folder)}"
            )
        elif (
            same_layout
            and previous
            and properties[_WRITE_PROPERTY] == previous.folder
            and contents.extends(previous)
        ):
            _add_partitions(
                spark,
                name,
                contents,
                contents.partitions.keys() - previous.partitions.keys(),
            )
            spark.sql(f"ALTER TABLE {name} SET {_format_table_properties(contents)}")
        else:
            # Build the table under a staging name first, so that readers never see it with partitions missing.
            staging_table = f"{name}_{uuid.uuid4().hex}"
            _create_table(spark, staging_table, contents)
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def point_keyed_table(
    spark: SparkSession, name: str, contents: Contents, previous: Contents | None = None
) -> None:
    """Register a keyed table's change batches as `<name>_changes`, and the latest rows per key as the view `name`."""
    batch_column = contents.partition_by
    keys = ", ".join(f"`{key}`" for key in contents.keys)
    select_list = ", ".join(
        f"`{column}`" for column in contents.schema.names if column != batch_column
    )
    latest_batch_query = f"SELECT {keys}, max({batch_column}) AS newest FROM {name}_changes WHERE {batch_column} > {contents.batches[0]}"
    join_condition = " AND ".join(
        f"stored.`{key}` <=> changed.`{key}`" for key in contents.keys
    )
    with _get_lock(name):
        point_table(spark, f"{name}_changes", contents, previous)
        _create_or_alter_view(
            spark,
            name,
            f"SELECT {select_list} FROM {name}_changes AS stored "
            f"ANTI JOIN ({latest_batch_query} GROUP BY {keys}) AS changed ON {join_condition} AND {batch_column} < newest",
        )


def swap_views_atomically(
    spark: SparkSession, namespace: str, tables: Mapping[str, Contents]
) -> None:
    """Switch several views in a namespace to new contents in a single catalog operation (a blue-green swap).

    Each relation is a static view that filters the `publication` union view; the optimizer prunes the other branches.
    `publication` reads one of two table slots. The inactive slot is pointed to the new files, then the view is
    switched to that slot.
    """
    publication_view = f"{namespace}.publication"
    columns_by_table = {
        name: [c for c in contents.schema if c.name != contents.partition_by]
        for name, contents in tables.items()
    }

    def build_union_branch(relation: str, slot: str) -> str:
        select_exprs = (
            f"{f'`{column.name}`' if name == relation else f'CAST(NULL AS {column.dataType.simpleString()})'} "
            f"AS `{name}_{column.name}`"
            for name in columns_by_table
            for column in columns_by_table[name]
        )
        return f"SELECT '{relation}' AS relation, {', '.join(select_exprs)} FROM {namespace}.{relation}_{slot}"

    with _get_lock(publication_view):
        current_ddl = (
            spark.sql(f"SHOW CREATE TABLE {publication_view}").first()[0]
            if spark.catalog.tableExists(publication_view)
            else ""
        )
        inactive_slot = (
            "slot_b"
            if f"{namespace}.{next(iter(tables))}_slot_a" in current_ddl
            else "slot_a"
        )
        for name, contents in tables.items():
            point_table(spark, f"{namespace}.{name}_{inactive_slot}", contents)
        _create_or_alter_view(
            spark,
            publication_view,
            " UNION ALL ".join(
                build_union_branch(name, inactive_slot) for name in tables
            ),
        )
        existing_views = {
            row.viewName
            for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()
            if not row.isTemporary
        }
        for name in sorted(columns_by_table.keys() - existing_views):
            column_defs = ", ".join(
                f"`{column.name}`{_format_comment(column)}"
                for column in columns_by_table[name]
            )
            select_list = ", ".join(
                f"`{name}_{column.name}`" for column in columns_by_table[name]
            )
            query = f"SELECT {select_list} FROM {publication_view} WHERE relation = '{name}'"
            spark.sql(f"CREATE VIEW {namespace}.{name} ({column_defs}) AS {query}")


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or alter it in place. CREATE OR REPLACE would drop it first, leaving it briefly unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _get_lock(name: str) -> threading.Lock:
    return _locks.setdefault(name, threading.Lock())


def _create_table(spark: SparkSession, name: str, contents: Contents) -> None:
    partition_clause = (
        f"PARTITIONED BY (`{contents.partition_by}`)" if contents.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({_format_column_list(contents.schema)}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(contents.folder)} {_format_table_properties(contents)}"
    )
    _add_partitions(spark, name, contents, contents.partitions)


def _add_partitions(
    spark: SparkSession, name: str, contents: Contents, partition_values: Iterable[str]
) -> None:
    clauses = [
        f"PARTITION (`{contents.partition_by}` = {'NULL' if value == NULL_PARTITION else int(value)}) "
        f"LOCATION {_quote_literal(contents.partitions[value])}"
        for value in partition_values
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _format_table_properties(contents: Contents) -> str:
    properties = {
        _LAYOUT_PROPERTY: _compute_layout_fingerprint(contents),
        _WRITE_PROPERTY: contents.folder,
    }
    return f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in properties.items())})"


def _compute_layout_fingerprint(contents: Contents) -> str:
    """Hash the column definitions and partition column, the table metadata that SET LOCATION doesn't update."""
    return hashlib.sha256(
        f"{_format_column_list(contents.schema)}/{contents.partition_by}".encode()
    ).hexdigest()


def _format_column_list(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}{_format_comment(column)}"
        for column in schema
    )


def _format_comment(column: StructField) -> str:
    return (
        f" COMMENT {_quote_literal(column.metadata['comment'])}"
        if "comment" in column.metadata
        else ""
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
