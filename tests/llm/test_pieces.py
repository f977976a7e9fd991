"""Encoding and decoding of texts."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from tollgate.llm.pieces import Encoder, Vocabulary, decode_texts, default_vocabulary, encode_texts, id_parts


def test_round_trip(spark):
    texts = [None, "", " ", "  a  b ", "▁ and ▁▁", "𝄞\x00\r\n\té", "x" * 50_000, "same", "same"]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, token_ids string")
    vocabulary = default_vocabulary()
    rows = decode_texts(encode_texts(df, vocabulary), vocabulary).collect()
    assert [r.decoded for r in sorted(rows, key=lambda r: r.id)] == texts
    assert encode_texts(df.limit(0), vocabulary).count() == 0


def test_ids_are_decoded_in_bounded_parts(spark):
    ids = pa.array([[9], [1, 2, 3], None, [], [4] * 7, [5, 6], [7, 8], None], pa.list_(pa.int32())).slice(1)
    parts = list(id_parts(ids, 4))
    assert [len(p.flatten()) for p in parts] == [3, 7, 4]
    assert pa.concat_arrays(parts).equals(ids)

    vocabulary = default_vocabulary()
    texts = ["a b " * 30_000 if i % 5 else None for i in range(50)]  # more ids than one part holds
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    rows = decode_texts(encode_texts(df, vocabulary), vocabulary).select("id", "decoded").collect()
    assert [r.decoded for r in sorted(rows)] == texts


def test_unigram_model_finds_the_best_split():
    pieces = ["<unk>", "▁", "a", "b", "ab", "ba", "aba", "▁a", "bb"]
    scores = [0.0, -2.0, -3.0, -3.1, -4.2, -4.0, -6.5, -4.4, -6.0]
    encoder = Encoder(Vocabulary(pieces, scores, [], 0, False, list(range(1, len(pieces)))))
    for text in map("".join, itertools.product("ab", repeat=6)):
        best = {0: 0.0}
        whole = "▁" + text
        for end in range(1, len(whole) + 1):
            best[end] = max(best[end - len(p)] + s for p, s in zip(pieces[1:], scores[1:]) if whole[:end].endswith(p) and end - len(p) in best)
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert "".join(pieces[i] for i in ids) == whole
        assert abs(sum(scores[i] for i in ids) - best[len(whole)]) < 1e-9


def test_ids_equal_those_of_the_model_library():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = Encoder(default_vocabulary(), remembered=50)
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choices(["the", "ing", " ", "  ", "É", "𝄞", "\n", "不", "ion", "er", " " * 9, "s", "2024", "."], k=rnd.randrange(25)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)
