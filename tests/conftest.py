import os
import random

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.support import append_input_files, read_input_rows
from tests.tangled_tables import generate_fuzz_tables

# Tables whose first column is a unique key.
KEYED_TABLES = {"employees", "projects", "food_users", "food_orders", "dishes"}


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def override(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def skew_sensitive(scattered, settings):
    """Lower the adaptive query execution thresholds so skew is detected even in small inputs."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_dir(spark, samples, tmp_path_factory):
    """Write the sample tables with injected nulls, duplicate rows and key collisions, shuffled into three files each."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for name in INPUT_SCHEMAS:
        rows = read_input_rows(f"{samples}/sf0.01", name)
        if name == "routine_calls":
            # Redelivered calls are always exact copies, so deduplicate first and add duplicates only after corruption.
            rows = list({row["call_id"]: row for row in rows}.values())
        n_protected_columns = (
            3 if name == "routine_calls" else int(name in KEYED_TABLES)
        )
        columns = list(rows[0])[n_protected_columns:]
        for row in rng.sample(rows, len(rows) // 5):
            column = rng.choice(columns)
            row[column] = rng.choice([None, rng.choice(rows)[column]])
        if name not in KEYED_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            append_input_files(data_dir, **{name: rows[part::3]})
    return str(data_dir)


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("tangled"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture
def inbox(tmp_path):
    """Return an input directory for ``append_input_files``."""
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
