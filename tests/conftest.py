"""Shared pytest fixtures."""

import pytest

from tests.hostile import write_adversarial_tables
from tests.support import get_data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session", params=["sf0.01", "hostile"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "hostile":
        return write_adversarial_tables(
            tmp_path_factory.mktemp("hostile"), like=get_data_dir("sf0.001")
        )
    return get_data_dir(request.param)
