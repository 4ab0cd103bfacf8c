import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from lakeforge.session import build_session
    checkpoint = tempfile.mkdtemp(prefix="lakeforge-tests-")
    return build_session("local[4]", shuffle_partitions=4, checkpoint_dir=checkpoint)


@pytest.fixture(scope="session")
def data_dir():
    """The smallest scale folder of the raw tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def workdir(spark):
    from lakeforge.session import fresh_dir
    return fresh_dir(spark, "test")


def rows(df, order=None):
    """Collected rows as sorted tuples (NULLs sort first)."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
