"""Scratch storage fixture for the text operator tests."""

import pytest

from ridgepole.sources.scratch import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space
