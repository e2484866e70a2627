import pytest
from pyspark.sql import functions as F


@pytest.fixture
def plain(spark):
    """Return a session without the recommended settings and with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def tally(spark):
    """Instrument a DataFrame's key column with an accumulator that counts the values read across all jobs."""

    def track_reads(df, key):
        read_count = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(
            lambda value: read_count.add(1) or value,
            df.schema[key].dataType,
            useArrow=False,
        )
        return df.withColumn(key, counting_udf.asNondeterministic()(key)), read_count

    return track_reads


@pytest.fixture
def watch(monkeypatch):
    """Spy on a module's function and capture the DataFrames passed as its first argument."""

    def spy_on(module, name):
        captured, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args, **kwargs: captured.append(df)
            or original(df, *args, **kwargs),
        )
        return captured

    return spy_on
