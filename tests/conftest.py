import os
from contextlib import chdir
from pathlib import Path

import pytest

from gaintree.operators import profile, search
from gaintree.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start Spark in a temp directory so that, as on a cluster, Python workers cannot import the package from the repo.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_paths(monkeypatch):
    """Force the large-data code paths (screening and bucketed cumulative sums) on small inputs."""
    monkeypatch.setattr(search, "UNSCREENED_VALUES", 0)
    monkeypatch.setattr(profile, "BUCKET_ROWS", 20)


@pytest.fixture(params=["small-data paths", "large-data paths"])
def either_path(request):
    if request.param == "large-data paths":
        request.getfixturevalue("large_data_paths")
