from __future__ import annotations

import pytest

from tallyhouse.llm import linking


@pytest.fixture
def placements(monkeypatch):
    """Record the input row count of each ``search_blocks`` call."""
    row_counts = []
    search_blocks = linking.search_blocks

    def search_blocks_spy(df, *args):
        row_counts.append(df.count())
        return search_blocks(df, *args)

    monkeypatch.setattr(linking, "search_blocks", search_blocks_spy)
    return row_counts
