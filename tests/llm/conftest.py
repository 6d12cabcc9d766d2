"""Fixtures for the corpus tests."""

import pytest

from swipesieve.llm import joins


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a very large corpus by disabling broadcasts and lowering the hot-key threshold to a few rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_STRIPE_ROWS", 4)
    monkeypatch.setattr(joins, "_SAMPLED_ONE_IN", 1)
