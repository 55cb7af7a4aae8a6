import pytest

from gaintree.operators import joins


@pytest.fixture
def shuffled_lookups(monkeypatch):
    """Force the large-data join path on small inputs: disable broadcast and salt hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
