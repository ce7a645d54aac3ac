import pytest
from hypothesis import settings

from aquatally.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables

settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "aquatally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tiny tables the JVM's optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use UTC+14 to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a data directory containing the handwritten edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
