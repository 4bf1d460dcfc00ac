import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ioclake.tables import configure, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ioclake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="ioclake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sample tables at sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ioclake-test-")


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest sample tables, for schemas and brute-force comparisons."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def make_feed(spark, small):
    """Build (payloads, sources) for one invented feed with the stored table schemas.

    The bodies given to it are made up for the tests.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from ioclake.tables import read

    pay_schema = read(spark, small, "feed_payloads").schema
    src_all = read(spark, small, "feed_sources")

    def build(parser, bodies, **settings):
        base = src_all.where(F.col("parser") == parser).orderBy("source_id").limit(1)
        src = base.withColumn("source_id", F.lit("test_src")).withColumn("enabled", F.lit(True))
        for k, v in settings.items():
            col = F.lit(v) if not isinstance(v, list) else F.array(*[F.lit(x) for x in v])
            src = src.withColumn(k, col.cast(dict(src.dtypes)[k]))
        t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
        rows = []
        for i, body in enumerate(bodies):
            rec = {f.name: None for f in pay_schema.fields}
            rec.update(payload_id=1000 + i, run_id=f"run{i}", source_id="test_src", fetched_at=t + dt.timedelta(minutes=i),
                       http_status=200, body=body if isinstance(body, (bytes, type(None))) else body.encode())
            rows.append(tuple(rec[f.name] for f in pay_schema.fields))
        return spark.createDataFrame(rows, pay_schema), src

    return build
