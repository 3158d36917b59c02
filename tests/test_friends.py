"""Influence in the network of friends against the solved equations."""

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.operators import favourites


def test_items_that_most_named_like_are_counted_in_small_steps(monkeypatch):
    monkeypatch.setattr(favourites, "LIKES_TOGETHER", 3)
    rows = [
        {"users": [1, 2], "items": [5, 6, 7], "own": False},
        {"users": [2, 3], "items": [6, 7], "own": False},
        {"users": [2], "items": [7, 9], "own": True},
        {"users": [3], "items": [6, 7], "own": True},
    ]
    schema = pa.schema([("users", pa.list_(pa.int64())), ("items", pa.list_(pa.int32())), ("own", pa.bool_())])
    found = favourites.most_liked(pa.Table.from_pylist(rows, schema), 2).to_pylist()
    assert [tuple(r.values()) for r in found] == [(1, 1, 5, 1), (1, 2, 6, 1), (2, 1, 6, 2), (2, 2, 5, 1)]
