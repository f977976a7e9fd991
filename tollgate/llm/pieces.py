"""Encode texts to SentencePiece ids and back, with the vocabulary of a trained model.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links list the pieces that end there, and the best way to reach the
position is relaxed over them.  For a unigram model the best way has the
highest score.  For a merge (BPE) model it is the piece that merging would
leave behind the one before it; there is exactly one such piece.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.tables import map_texts, read

TOKENS = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])
_SPACE = "▁"
_CHUNKS = re.compile(r" *[^ ]+| +")
_NONE, _START, _BYTES = -3, -2, -1


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with what a text needs to be split into them."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]  # ids of the 256 single bytes; empty if the model has none
    unknown: int
    merges: bool  # a BPE model
    ordinary: list[int] = field(repr=False)  # ids that stand for their own characters

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a SentencePiece model file whose normalizer leaves texts as they are."""
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm, kind, piece = model.normalizer_spec, model.trainer_spec.model_type, pb.ModelProto.SentencePiece
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or kind not in (1, 2):
            raise ValueError("only unigram and BPE models with plain normalization are supported")
        of = lambda *types: [i for i, p in enumerate(model.pieces) if p.type in types]
        return Vocabulary(
            [p.piece for p in model.pieces], [p.score for p in model.pieces], of(piece.BYTE),
            of(piece.UNKNOWN)[0], kind == 2, of(piece.NORMAL, piece.USER_DEFINED),
        )


class Encoder:
    """Splits texts into pieces; remembers the words it has seen lately."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 200_000):
        self.v, self.remembered = vocabulary, remembered
        self.ids = {vocabulary.pieces[i]: i for i in vocabulary.ordinary}
        if any(_SPACE in p.lstrip(_SPACE) for p in self.ids):
            raise ValueError("pieces that reach over a blank are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.least = min(vocabulary.scores) - 10
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.signs = frozenset(p for p in self.ids if len(p) == 1)
        self.lengths = [len(p) for p in vocabulary.pieces]
        self.follows: dict[int, bool] = {}
        self.borders: dict[tuple[int, bool], list[tuple[str, float]]] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        out = []
        for word in _CHUNKS.findall(" " + text) if text else ():
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= self.remembered:  # words not met again since then are forgotten
                    self.older, self.words = self.words, {}
                ids = self.words[word] = self.older.get(word) or np.array(self._word(word), np.int32).tobytes()
            out.append(ids)
        return b"".join(out)

    def _word(self, word: str) -> list[int]:
        parts = word.split(_SPACE)  # a sign that the model would read as a blank goes as bytes
        ids = self._split(parts[0].replace(" ", _SPACE))
        for part in parts[1:]:
            ids += self._as_bytes(_SPACE) + self._split(part)
        return ids

    def _as_bytes(self, char: str) -> list[int]:
        return [self.v.byte_ids[b] for b in char.encode()] if self.v.byte_ids else [self.v.unknown]

    def _split(self, text: str) -> list[int]:
        known = self.signs.issuperset(text)
        last = [_START] + [_NONE] * len(text)
        (self._merged if self.v.merges else self._best)(text, last, known)
        ids: list[int] = []
        at = len(text)
        while at:
            if last[at] == _BYTES:
                ids += reversed(self._as_bytes(text[at - 1]))
                at -= 1
            else:
                ids.append(last[at])
                at -= self.lengths[last[at]]
        return ids[::-1]

    def _merged(self, text: str, last: list[int], known: bool) -> None:
        """Fill in the one piece that can end at each position after merging."""
        follows = self.follows
        if not known:  # characters without a piece never merge, so their places are fixed
            for at, sign in enumerate(text):
                if sign not in self.signs:
                    last[at + 1] = _BYTES
        for end, piece in self.automaton.iter(text):
            if last[end + 1] == _NONE and (left := last[end + 1 - self.lengths[piece]]) != _NONE:
                pair = left << 32 | piece
                fits = follows.get(pair)
                if fits is None:
                    if len(follows) > 1_000_000:
                        follows.clear()
                    fits = follows[pair] = self._stay_apart(left, piece)
                if fits:
                    last[end + 1] = piece

    def _best(self, text: str, last: list[int], known: bool) -> None:
        """Fill in the last piece of the highest-scoring way to each position."""
        score = [0.0] * (len(text) + 1)
        done = 0

        def single(upto: int) -> None:
            for at in range(done, upto):
                if text[at] not in self.signs:
                    last[at + 1], score[at + 1] = _BYTES, score[at] + self.least

        for end, piece in self.automaton.iter(text):
            if not known:
                single(end)
                done = end
            start = end + 1 - self.lengths[piece]
            if last[start] != _NONE and (last[end + 1] == _NONE or score[start] + self.v.scores[piece] > score[end + 1]):
                last[end + 1], score[end + 1] = piece, score[start] + self.v.scores[piece]
        single(len(text))

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if merging the characters of both pieces ends with just these two.

        The parts at the border grow in the order of their scores; the pieces
        stay apart unless some pair of parts would merge over the border first.
        """
        before, after = self._border(left, True), self._border(right, False)
        if not after or not before:
            return bool(after) and left < 0
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            over = self.ids.get(a + b)
            if over is not None and self.v.scores[over] > a_until and self.v.scores[over] >= b_until:
                return False
            if a_until == b_until == -math.inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def _border(self, piece: int, right: bool) -> list[tuple[str, float]]:
        """The outermost parts of a piece while it is merged, each with the score of the merge that ends it.

        Empty for a piece that merging never makes.
        """
        if (piece, right) not in self.borders:
            parts, grown = list(self.v.pieces[piece]) if piece >= 0 else [], []
            while len(parts) > 1:
                pairs = ((self.v.scores[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None)
                score, k = max(pairs, default=(0, 1))
                if k == 1:
                    parts = []
                    break
                if -k == (len(parts) - 2 if right else 0):
                    grown.append((parts[-1 if right else 0], score))
                parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
            self.borders[piece, right] = [*grown, (parts[0], -math.inf)] if parts else []
        return self.borders[piece, right]


_encoders: dict[str, Encoder] = {}


def _token_lists(texts: pa.Array, encoder: Encoder) -> pa.Array:
    rows = [None if t is None else encoder.encode(t) for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(r or b"") // 4 for r in rows])]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(r for r in rows if r), np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets, mask=np.array([r is None for r in rows] + [False])), values)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the pieces of each text; it replaces a column of that name.

    Null texts have null ids, empty texts an empty list.  Characters without a
    piece become their UTF-8 bytes, and so does U+2581, the model's own sign
    for a blank; all other texts get the ids that the model's library gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = str(id(shared))

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        return {"token_ids": _token_lists(batch.column(text), _encoders[key])}

    return map_texts(docs, text, TOKENS, encode)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that lists of ids stand for; null lists give null."""
    plain = [p.replace(_SPACE, " ").encode() for p in vocabulary.pieces]
    for byte, i in enumerate(vocabulary.byte_ids):
        plain[i] = bytes([byte])
    spelled = pa.array(plain, pa.large_binary()).take(ids.flatten())
    lengths = np.array([0 if n is None else n for n in pa.compute.list_value_length(ids).to_pylist()], np.int64)
    rows = np.concatenate([[0], np.cumsum(lengths)])
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[rows] if len(spelled) else np.zeros(len(rows), np.int64)
    data = spelled.buffers()[2].to_pybytes() if len(spelled) else b""
    texts = [data[a + 1 : b].decode(errors="replace") for a, b in zip(offsets, offsets[1:])]
    return pa.array([t if ok else None for t, ok in zip(texts, ids.is_valid().to_pylist())], pa.string())


def id_parts(ids: pa.ListArray, most: int = 1 << 20) -> Iterator[pa.ListArray]:
    """Consecutive parts of an array of lists with at most ``most`` ids each, or one row."""
    offsets = ids.offsets.to_numpy()
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield ids.slice(at, to - at)
        at = to


def decode_texts(tokens: DataFrame, vocabulary: Vocabulary, name: str = "decoded") -> DataFrame:
    """Add the text that ``token_ids`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:  # decoding takes many times the space of the ids, so it goes part by part
            for part in id_parts(ids):
                yield decode_ids(part, shared.value)

    return tokens.withColumn(name, decode("token_ids"))


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 32,000 pieces in the folder of public tokenizers (by default the one that TOKENIZER_DIR names)."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Documents with their ids and the number of ids."""
    return encode_texts(docs, default_vocabulary()).withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The ids of every document, and whether they decode to its very text."""
    encoded = encode_documents(read(spark, tables, "documents").select("doc_id", "text"))
    decoded = decode_texts(encoded, default_vocabulary())
    return decoded.select("doc_id", "n_tokens", "token_ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
