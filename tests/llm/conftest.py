"""The table set that is large enough for held-out accuracy."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.1")
