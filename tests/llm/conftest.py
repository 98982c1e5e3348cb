from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_corpus(data_dir) -> str:
    """Return the path to the smallest sample corpus, which keeps brute-force checks fast."""
    return str(Path(data_dir).with_name("sf0.001"))
