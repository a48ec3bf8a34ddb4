import os

import pytest

from biotope.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one dataset scale; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", 8, extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    yield s
    s.stop()
