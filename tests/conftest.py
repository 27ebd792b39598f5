import os

import pytest

from kerbstone.session import build_session
from tests import mini_city
from tests.made_up_tables import generate_dirty_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Fail on any plan with an implicit Cartesian product, including intermediate plans.
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spark_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(spark_settings):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones do."""
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def mini_files(tmp_path_factory):
    """Write a small OSM extract and trips CSV, and return their paths."""
    folder = tmp_path_factory.mktemp("mini")
    (folder / "mini.osm").write_text(mini_city.EXTRACT_XML, encoding="utf-8")
    (folder / "trips.csv").write_text(mini_city.TRIPS_CSV, encoding="utf-8")
    return str(folder / "mini.osm"), str(folder / "trips.csv")
