"""Shared configuration for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    """Partition even tiny corpora into multiple buckets, as happens at scale."""
    monkeypatch.setattr("cartlake.llm.exchange.MIN_BUCKET_BYTES", 1)
