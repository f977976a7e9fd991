"""Word hashing against plain regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tollgate.llm import wordhash

TEXTS = ["a b  c", None, "", "abc", "def ghi", " É x-y Zz9 ", "zz9", "the the\tthe\nend", "漢字 漢 字"]


@pytest.mark.parametrize(("members", "pattern"), [
    (wordhash.LETTERS, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (wordhash.UNSPACED, rb"[^\x20\x09-\x0D]+")])
@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
def test_words_match_a_regular_expression(monkeypatch, members, pattern, chunk):
    monkeypatch.setattr(wordhash, "_CHUNK", chunk)
    fold = members is wordhash.LETTERS
    got = wordhash.words(pa.array(TEXTS), members, fold)
    want = [(i, w) for i, t in enumerate(TEXTS) for w in re.findall(pattern, (t or "").encode().lower() if fold else (t or "").encode())]
    data = got.data.tobytes()
    spelled = [(int(r), data[s:e].lower() if fold else data[s:e]) for r, s, e in zip(got.rows, got.starts, got.ends)]
    assert spelled == want
    by_hash = {}
    for h, (_, w) in zip(got.hashes.tolist(), want):
        assert by_hash.setdefault(h, w) == w
    assert len(by_hash) == len({w for _, w in want})


def test_windows_depend_on_their_words_only():
    values = np.random.default_rng(1).integers(0, 1 << 62, 60, np.uint64)
    twice = np.concatenate([values, values])
    for n in range(1, 20):
        hashes = wordhash.window_hashes(twice, n)
        assert len(hashes) == len(twice) - n + 1
        assert (hashes[:41] == hashes[60:101]).all()
        assert len(set(hashes.tolist())) == 60
        at = np.array([0, 5, 60])
        assert (wordhash.window_hashes_at(twice, at, n) == hashes[at]).all()
        low = wordhash.sliding_min(twice, n)
        assert low.tolist() == [min(twice[i : i + n]) for i in range(len(twice) - n + 1)]


def test_slices_cover_the_batch():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 50, "", "dd"]})
    parts = list(wordhash.slices(batch, "text", 6))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert [p.num_rows for p in parts] == [3, 1, 2]
