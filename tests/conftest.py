import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from riskspark.session import build_session

    session = build_session("local[4]", app_name="riskspark-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("riskspark.output.dir", str(tmp_path_factory.mktemp("riskspark-out")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def approx_rows(a, b, tol=1e-9):
    """Compare two lists of row tuples, floats within a relative/absolute tolerance."""
    import math

    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                elif x == y:  # equal, infinities included
                    continue
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, rb)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
