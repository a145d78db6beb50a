import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if it creates a Python UDF."""

    def fail_on_udf(*args, **kwargs):
        pytest.fail("This operator must use SQL functions only")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_udf)
