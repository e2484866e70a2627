from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom import cli, schemas
from starloom.analytics import jobs as analytics
from starloom.plans import jobs, loads
from starloom.plans.layers import Layers
from starloom.quality import jobs as quality
from starloom.session import LOAD_TIME_SETTING
from starloom.sources.tables import BATCH_SIZE_SETTING, read_source
from starloom.statements import build_statement
from tests.awkward import to_extract_lines
from tests.support import (
    LOAD_TIME,
    run_reference_query,
    create_df,
    ordered_rows,
    rows,
    run_sql,
    write_tables,
)
from tests.tidy import CLEAN_SNAPSHOT

SALES_FILE = schemas.EXTRACT_FILES[schemas.SALES]


def delivery(spark, broken_per_chunk=(), without=None):
    """Build extract lines from the clean snapshot, optionally adding sales chunks of synthetic malformed lines."""
    lines = [line for line in to_extract_lines(CLEAN_SNAPSHOT) if line[0] != without]
    for chunk_no, count in enumerate(broken_per_chunk, start=100):
        lines += [
            (SALES_FILE, chunk_no, line_no, "broken") for line_no in range(1, count + 2)
        ]
    return create_df(spark, schemas.EXTRACT_LINES, lines)


def get_table_statuses(report):
    return [table.status for table in report.tables.values()]


def layers_with_a_failing_table(spark, data_dir, failing_table):
    def read_table(_, table):
        raw_df = read_source(spark, data_dir, table)
        return (
            raw_df.filter(F.raise_error(F.lit("disk on fire")).isNull())
            if table == failing_table
            else raw_df
        )

    return Layers(spark, read_table, stored=["bronze"])


def test_bronze_load_reports_row_counts_and_is_idempotent(spark, warehouse, small_dir):
    report_columns = "load_order, table_name, 'loaded', accepted, rejected, NULL"
    expected_report = run_sql(
        small_dir, f"SELECT {report_columns} FROM ({build_statement('extract_counts')})"
    )
    for _ in range(2):
        assert rows(jobs.load_bronze(spark, small_dir, warehouse)) == rows(
            expected_report
        )
    customers = run_reference_query(small_dir, "csv_ingest").drop(
        ["chunk_no", "line_no"]
    )
    assert rows(warehouse.table_scan("bronze.crm_cust_info")) == rows(customers)
    rejects = sum(
        (
            rows(warehouse.table_scan(f"quarantine.{table}_lines"))
            for table in schemas.BRONZE_SCHEMAS
        ),
        Counter(),
    )
    assert rejects == rows(run_reference_query(small_dir, "csv_rejects"))
    assert (
        warehouse.table_scan("audit.bronze_load")
        .filter("seconds > 0 AND total_seconds >= seconds")
        .count()
        == 6
    )


def test_reject_limit_applies_per_chunk(spark, warehouse):
    assert (
        get_table_statuses(
            loads.load_bronze(warehouse, delivery(spark, broken_per_chunk=[10, 10]))
        )
        == ["loaded"] * 6
    )


def test_silver_load_stops_at_first_failure(spark, warehouse, small_dir):
    report = loads.load_silver(
        warehouse, layers_with_a_failing_table(spark, small_dir, schemas.SALES)
    )
    assert get_table_statuses(report) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert warehouse.tables() == [
        "audit.silver_load",
        "silver.crm_cust_info",
        "silver.crm_prd_info",
    ]
    assert (
        "disk on fire"
        in warehouse.table_scan("audit.silver_load")
        .filter("status = 'failed'")
        .first()["error"]
    )


def test_published_star_schema_is_queryable_and_documented(
    spark, warehouse, awkward_dir
):
    catalog = jobs.publish_gold(spark, awkward_dir, warehouse)
    expected = Counter()
    for relation in schemas.GOLD_SCHEMAS:
        table = run_reference_query(awkward_dir, relation)
        assert (
            rows(spark.table(f"test_gold.{relation}"))
            == rows(spark.table(relation))
            == rows(table)
        )
        expected.update(
            (relation, name, table.num_rows, table[name].null_count, True)
            for name in table.schema.names
        )
    assert (
        rows(catalog.withColumn("description", F.col("description").endswith(".")))
        == expected
    )


def test_dimension_cannot_be_published_separately_from_fact_table(
    spark, warehouse, small_dir
):
    jobs.publish_gold(spark, small_dir, warehouse)
    published_df = warehouse.table_scan("gold.dim_products")
    with pytest.raises(ValueError, match="published together"):
        warehouse.full_refresh(
            "gold.dim_products",
            published_df.limit(1),
            label="a publication that stopped here",
        )
    assert rows(Layers.stored_in(warehouse).gold("dim_products")) == rows(published_df)
    assert rows(spark.table("test_gold.dim_products")) == rows(published_df)


def test_refresh_builds_star_schema_from_accepted_lines_and_serves_reports(
    spark, warehouse, awkward_dir, tmp_path
):
    sales_mart = jobs.refresh_warehouse(spark, awkward_dir, warehouse)

    accepted_rows = {}
    for table, schema in schemas.BRONZE_SCHEMAS.items():
        types = (
            column.dataType.simpleString().removesuffix("_ntz") for column in schema
        )
        casts = (
            f"fields[{position}]::{type_name}"
            for position, type_name in enumerate(types, start=1)
        )
        predicate = f"reason IS NULL AND source_file = '{schemas.EXTRACT_FILES[table]}'"
        sql = f"SELECT {', '.join(casts)} FROM ({build_statement('parsed_lines')}) WHERE {predicate}"
        accepted_rows[table] = ordered_rows(run_sql(awkward_dir, sql))
    typed_dir = write_tables(tmp_path / "typed", accepted_rows)
    assert rows(sales_mart) == rows(
        run_reference_query(typed_dir, "sales_mart").select(sales_mart.columns)
    )
    for layer in ("bronze", "silver", "gold"):
        report = run_reference_query(typed_dir, f"{layer}_quality_report")
        assert rows(
            warehouse.table_scan(f"quality.{layer}_report", report.schema.names)
        ) == rows(report)
    for job in (
        analytics.sales_cube,
        analytics.sales_by_category,
        analytics.top_customers_by_country,
        analytics.customer_report,
        analytics.product_report,
        quality.check_foreign_keys,
    ):
        assert rows(job(spark, warehouse.root)) == rows(
            run_reference_query(typed_dir, job.__name__)
        )


def test_incomplete_extract_publishes_nothing(spark, warehouse, tmp_path):
    lines = ordered_rows(
        delivery(spark, without=schemas.EXTRACT_FILES[schemas.LOCATIONS])
    )
    sales_mart = jobs.refresh_warehouse(
        spark, write_tables(tmp_path / "data", {"extract_lines": lines}), warehouse
    )
    assert (sales_mart.count(), len(sales_mart.columns)) == (0, 16)
    assert not [
        table for table in warehouse.tables() if table.startswith(("silver.", "gold."))
    ]


def test_cli_loads_csv_files_into_queryable_star_schema(spark, settings, tmp_path):
    settings({LOAD_TIME_SETTING: LOAD_TIME})
    input_dir = tmp_path / "delivery"
    warehouse_root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "answer")
    assert cli.main(["refresh", str(input_dir), warehouse_root]) == 1

    for source_file, _, _, text in to_extract_lines(CLEAN_SNAPSHOT):
        (input_dir / source_file).parent.mkdir(parents=True, exist_ok=True)
        with (input_dir / source_file).open("a", newline="") as file:
            file.write(f"{text}\r\n")
    assert (
        cli.main(
            [
                "refresh",
                str(input_dir),
                warehouse_root,
                "--load-time",
                "1985-06-07 08:09:10",
            ]
        )
        == 0
    )

    query = """
        SELECT country, birthdate, sum(sales_amount), (SELECT max(dwh_create_date) FROM silver.erp_loc_a101) AS stamp
        FROM gold.fact_sales JOIN gold.dim_customers USING (customer_key) GROUP BY country, birthdate
    """
    assert cli.main(["sql", warehouse_root, query, "--output", output_dir]) == 0
    load_time = datetime(1985, 6, 7, 8, 9, 10)
    result = spark.read.parquet(output_dir)
    assert rows(result) == Counter(
        [("Germany", date(1980, 5, 6), 20, load_time), ("Canada", None, 20, load_time)]
    )


def test_cli_lists_and_runs_jobs(settings, small_dir, capsys):
    settings({LOAD_TIME_SETTING: LOAD_TIME})
    assert cli.main(["jobs"]) == cli.main(["run", "silver_categories", small_dir]) == 0
    stdout = capsys.readouterr().out
    assert "sales_by_category" in stdout and "|maintenance|" in stdout


def test_cli_applies_conf_and_lists_superseded_directories_without_deleting_them(
    spark, settings, warehouse, capsys
):
    settings({LOAD_TIME_SETTING: LOAD_TIME, BATCH_SIZE_SETTING: "1"})
    warehouse.full_refresh("layer.things", spark.range(1))
    superseded_dir = warehouse.contents("layer.things").folder
    warehouse.full_refresh("layer.things", spark.range(2))
    assert (
        cli.main(["superseded", warehouse.root, "--conf", f"{BATCH_SIZE_SETTING}=2"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        superseded_dir in stdout
        and warehouse.contents("layer.things").folder not in stdout
    )
    assert (
        spark.read.parquet(superseded_dir).count(),
        spark.conf.get(BATCH_SIZE_SETTING),
    ) == (1, "2")
