"""Shared fixtures for the corpus processing tests."""

import numpy as np
import pytest

from matrixframe.llm import (
    jaccard_join,
    packing,
    prefix_doubling,
    substring_dedup,
    suffix_dedup,
    tally,
)


def tally_in_any_order(rows, examine, *arguments, **options):
    """Run ``tally`` with randomized row order, since shuffle read order is nondeterministic on a cluster."""

    def examine_shuffled(table):
        return examine(table.take(np.random.default_rng().permutation(len(table))))

    return tally.tally(rows, examine_shuffled, *arguments, **options)


@pytest.fixture(params=["usual units", "tiny units"])
def any_units(request, monkeypatch):
    """Run a test with default size limits, then with tiny ones so a few rows exercise the large-corpus code paths."""
    if request.param == "tiny units":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(tally, "HOME_BYTES", (10_000, 20_000))
        monkeypatch.setattr(tally, "COUNTER_KEYS", 4_000)
        monkeypatch.setattr(tally, "MAX_FAN_OUT", 4)
        monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 3)
        monkeypatch.setattr(prefix_doubling, "CELL", 16)
        monkeypatch.setattr(packing, "LANE_TOKENS", 500)
        for module in (jaccard_join, substring_dedup, suffix_dedup):
            monkeypatch.setattr(module, "tally", tally_in_any_order)
