"""Blocks and buckets of a corpus."""

from __future__ import annotations

import numpy as np
import pytest

from tollgate.llm.blocks import layout, pack, pack_sorted, unpack, unpack_sorted


@pytest.mark.parametrize("block_bytes", [4 << 20, 8 << 20])
def test_messages_grow_no_faster_than_the_corpus(block_bytes):
    for total in (10**9, 10**12, 10**13, 10**14):
        blocks, bits = layout(total, block_bytes)
        assert blocks << bits <= max(2 * total / 1024, 1)
    assert layout(0, block_bytes) == (1, 0)


def test_packed_numbers_come_back():
    values = np.array([0, 7, 1 << 39, (1 << 40) - 1], np.uint64)
    assert unpack(pack(values), np.uint64).tolist() == unpack(pack(values, 5), np.uint64, 5).tolist() == values.tolist()
    assert unpack_sorted(pack_sorted(values, 5), np.uint64, 5).tolist() == values.tolist()
    assert unpack(pack(values[:0], 5), np.uint64, 5).tolist() == unpack_sorted(pack_sorted(values[:0]), np.uint64).tolist() == []
