from datetime import datetime

from starloom import schemas
from starloom.plans import jobs
from starloom.session import (
    LOAD_TIME_SETTING,
    LOAD_TIME_ENV_VAR,
    SQL_SETTINGS,
    load_time,
    with_recommended_settings,
)
from starloom.sources import sizing
from starloom.sources.tables import read_source
from tests.support import get_executed_plan


def test_recommended_settings_apply_without_overriding_existing_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    with_recommended_settings(session)
    expected = {**SQL_SETTINGS, "spark.sql.files.openCostInBytes": "8m"}
    assert {name: session.conf.get(name) for name in SQL_SETTINGS} == expected


def test_initial_shuffle_partitions_scale_with_largest_table(spark, small_dir):
    session = spark.newSession()
    session.conf.set(sizing.PARTITION_BYTES_SETTING, "1000")
    sales = read_source(session, small_dir, schemas.SALES)
    for df in (sales, read_source(session, small_dir, schemas.CUSTOMERS)):
        sizing.scale_shuffle_partitions(session, sizing.estimate_bytes(df))
    expected_partitions = sizing.estimate_bytes(sales) // 1000
    assert expected_partitions > 8
    assert f", {expected_partitions}), ENSURE_REQUIREMENTS" in get_executed_plan(
        sales.groupBy("sls_cust_id").count()
    )


def test_job_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    session.conf.set(sizing.PARTITION_BYTES_SETTING, "1000")
    original_conf = session.conf.getAll
    jobs.table_scan(session, small_dir).count()
    assert session.conf.getAll == original_conf


def test_load_time_prefers_setting_then_env_var_then_current_time(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setenv(LOAD_TIME_ENV_VAR, "2020-02-02")
    assert load_time(session) == datetime(2025, 1, 1)
    session.conf.unset(LOAD_TIME_SETTING)
    assert load_time(session) == datetime(2020, 2, 2)
    monkeypatch.delenv(LOAD_TIME_ENV_VAR)
    assert datetime.now() <= load_time(session) <= datetime.now()
