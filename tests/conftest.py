import os

import pytest

from adfunnel import sizes
from adfunnel.session import build_session
from adfunnel.sources import files, keyed
from adfunnel.sources.output import Output
from adfunnel.sources.versioned import VersionedTable
from tests.awkward_data import make_edge_case_tables
from tests.support import SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so each task receives many batches, as it would at scale."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Reduce the bucket size so small keyed stores use many buckets, as they would at scale."""
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 20_000)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Reduce the rows per task so small tables span many tasks, as they would at scale."""
    monkeypatch.setattr(sizes, "TASK_ROWS", 1000)


@pytest.fixture
def written_frames(monkeypatch) -> dict:
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_write = VersionedTable._write

    def capture_and_write(table, df):
        dfs_by_table[table.path.rpartition("/")[2]] = df
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "_write", capture_and_write)
    return dfs_by_table


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a one-time failure after a table version is written but before it is committed."""

    def inject_failure(table: str, version: int) -> None:
        original_create_json = files.create_json
        pending_suffixes = [f"/{table}/_versions/{version:010d}.json"]

        def create_json_or_crash(spark, path, content):
            if pending_suffixes and path.endswith(pending_suffixes[0]):
                raise SimulatedCrash(f"stopped at {pending_suffixes.pop()}")
            original_create_json(spark, path, content)

        monkeypatch.setattr(files, "create_json", create_json_or_crash)

    return inject_failure
