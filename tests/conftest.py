import pytest

from slotcast.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC time zone with a DST transition on 2026-03-08 to catch results that depend on the session time zone.
    session = build_session(
        "slotcast-tests",
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small synthetic dataset with nulls, ties, duplicates, extreme values and malformed files."""
    return builders.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))
