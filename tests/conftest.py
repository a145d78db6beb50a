import pytest

from feedweir.sources.object_store import ObjectStore
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test, then restore it."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return ObjectStore(str(tmp_path / "store"))
