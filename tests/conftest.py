import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coatcast import limits
from coatcast.session import build_session
from tests.awkward import write_edge_case_study

# Limits low enough that a few hundred rows exercise the code paths for very large or skewed tables.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 200,
    limits.GROUP_ROWS: 40,
    limits.TILE_VARIANTS: 16,
    limits.MAX_LISTED_COMPETITORS: 2,
    limits.TASK_CELLS: 1500,
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--studies",
        default="sf0.001,awkward-tight",
        help="Studies to compare results on: folders of TEST_DATA_DIR or 'awkward'; '-tight' lowers the size bounds.",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "study" in metafunc.fixturenames:
        metafunc.parametrize(
            "study", metafunc.config.getoption("studies").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone far from UTC to expose dates that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_study(folder)
    return str(folder)


@pytest.fixture
def set_limits(spark: SparkSession) -> Iterator:
    """Yield a function that overrides size limits for the duration of one test."""
    overridden_keys = set()

    def override_limits(overrides: dict[limits.Limit, int]) -> None:
        for limit, value in overrides.items():
            spark.conf.set(limit.key, value)
            overridden_keys.add(limit.key)

    yield override_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def study(request: pytest.FixtureRequest, set_limits) -> str:
    """Return the directory of each study selected with ``--studies`` for result comparison."""
    name = request.param.removesuffix("-tight")
    if name != request.param:
        set_limits(TIGHT_LIMITS)
    return (
        request.getfixturevalue(name)
        if name == "awkward"
        else str(request.getfixturevalue("data_folder") / name)
    )
