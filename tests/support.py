"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import SOURCE_SCHEMAS
from starloom.statements import build_statement

# Load timestamp of the sample tables.
LOAD_TIME = "2025-01-01 00:00:00"


def create_arrow_table(schema, records):
    return pyarrow.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )


def create_df(spark, schema, records):
    """Create a DataFrame from tuples. `schema` is a DDL string, a `StructType` or the name of a source table."""
    if isinstance(schema, str):
        schema = SOURCE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def ordered_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with doubles rounded to ten significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in record
        )
        for record in records
    ]


def rows(result):
    """Return the rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(ordered_rows(result))


def apply_rule(spark, rule, data_type, values):
    """Apply a single-column rule and return a mapping from each input value to its output."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return {
        value: result
        for value, result in ordered_rows(df.select("value", rule(df["value"])))
    }


def add_file(folder, table, records):
    """Append a Parquet part file to a source table in a data directory."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pyarrow.parquet.write_table(
        create_arrow_table(SOURCE_SCHEMAS[table], records), table_dir / file_name
    )


def write_tables(folder, tables):
    """Write all source tables to a data directory. Tables missing from `tables` are written empty."""
    for table in SOURCE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the source tables in a data directory."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, job_name):
    """Run a job's reference SQL statement in DuckDB and return the result."""
    return run_sql(data_dir, build_statement(job_name))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, as a measure of task skew."""
    partition_counts = rows(df.select(F.spark_partition_id()))
    return max(partition_counts.values()) / partition_counts.total()
