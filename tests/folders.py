"""Locate externally provided test datasets."""

import os
from pathlib import Path

import pytest


def require_test_data_dir(name: str) -> str:
    """Return a subdirectory of ``TEST_DATA_DIR``, or skip the test with a reason if it is unavailable."""
    folder = Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), name
    )
    if not folder.is_dir():
        pytest.skip(f"TEST_DATA_DIR holds no folder {name}")
    return str(folder)
