"""SentencePiece BPE encoding and decoding, vectorised over words.

A text is cut into words that no piece of the vocabulary crosses. Distinct
words are encoded together: their symbols lie in one flat array, and each round
finds the best-ranked pair of every word, merges it from the left, and drops
the words that have no pair left. Encoded words are kept for the rest of the
task, so a frequent word is merged once.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
NO_PAIR = np.int32(2**31 - 1)
#: Words kept per task before the store starts again, and words merged at once.
STORED_WORDS, CHUNK_WORDS = 300_000, 50_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces, scores and special ids of a model file."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    control_ids: frozenset[int]
    end_id: int
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback and no text normalisation.

        Raises ``ValueError`` for other models: their pieces or rules would
        need a different encoder."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        special = {i for i in ids if model.is_control(i) or model.is_byte(i) or model.is_unknown(i)}
        crossing = [p for i, p in enumerate(pieces) if i not in special and len(p) > 1 and ("\n" in p or SPACE in p.lstrip(SPACE))]
        probe = " a  Ａ́ "
        if not all(model.is_byte(int(i)) for i in byte_ids) or crossing or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path}: not a byte-fallback BPE model without normalisation")
        return cls(
            pieces, np.array([model.get_score(i) for i in ids]), byte_ids,
            frozenset(i for i in ids if model.is_control(i)), model.eos_id(), model.unk_id(),
        )


class Encoder:
    """Turns texts into piece ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        special = {*v.control_ids, v.unknown_id, *v.byte_ids.tolist()}
        symbols = {p: i for i, p in enumerate(v.pieces) if i not in special}
        self.real = len(v.pieces)
        for char in sorted({c for p in symbols for c in p} - symbols.keys()):
            symbols[char] = self.real + len(symbols)  # occurs in pieces but is none itself
        self.width = max(symbols.values()) + 2
        self.unseen = self.width - 1
        self.char_symbol = np.full(0x110000, self.unseen, dtype=np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.char_symbol[ord(symbol)] = i
        rank = np.unique(-v.scores, return_inverse=True)[1]
        pairs, joints, hasty = {}, set(), set()
        for piece, i in symbols.items():
            joints.update(symbols[a] * self.width + symbols[b] for a, b in zip(piece, piece[1:], strict=False))
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = i
                # A part that ranks behind the whole may meet a better pair
                # once merged, so only one of its occurrences merges a round.
                hasty.update(p for p in (left, right) if p is not None and p < self.real and rank[p] >= rank[i])
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.ranks = rank[self.merged].astype(np.int32)
        self.joints = np.array(sorted(joints), dtype=np.int64)
        self.single = np.zeros(self.width, dtype=bool)
        self.single[list(hasty)] = True
        self.store: dict[str, bytes] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (``NO_PAIR`` if it is no piece) and what it becomes."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word, as the bytes of an int32 array."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbol, place = self.char_symbol[codes], np.arange(len(codes))
        starts = np.zeros(len(codes), dtype=bool)
        starts[np.cumsum(lengths) - lengths] = True
        # Two characters that no piece holds side by side never merge.
        key = symbol[:-1] * self.width + symbol[1:]
        starts[1:] |= self.joints[np.minimum(np.searchsorted(self.joints, key), len(self.joints) - 1)] != key
        rank, merged = self._find(symbol, np.append(symbol[1:], self.unseen))
        rank[np.append(np.flatnonzero(starts)[1:], len(symbol)) - 1] = NO_PAIR
        done_place, done_symbol = [], []
        while len(symbol):
            first = np.flatnonzero(starts)
            size = np.diff(np.append(first, len(symbol)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            stay = best != NO_PAIR
            done_place.append(place[~stay])
            done_symbol.append(symbol[~stay])
            hit = np.flatnonzero(stay & (rank == best))
            if not len(hit):
                break
            # Of hits in a row, every second overlaps the one before.
            row_start = np.append(True, np.diff(hit) != 1)
            row = np.cumsum(row_start) - 1
            even = (np.arange(len(hit)) - np.flatnonzero(row_start)[row]) % 2 == 0
            word = np.repeat(np.arange(len(first)), size)[hit]
            leftmost = np.append(True, np.diff(word) != 0)
            hit = hit[even & (leftmost | ~self.single[merged[hit]])]
            symbol[hit] = merged[hit]
            stay[hit + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[hit] = changed[hit[~starts[hit]] - 1] = True
            symbol, place, starts, rank, merged, changed = (x[stay] for x in (symbol, place, starts, rank, merged, changed))
            left = np.flatnonzero(changed)
            right = np.minimum(left + 1, len(symbol) - 1)
            rank[left], merged[left] = self._find(symbol[left], symbol[right])
            rank[left[starts[right] | (left == right)]] = NO_PAIR
        place, symbol = np.concatenate(done_place), np.concatenate(done_symbol)
        order = np.argsort(place)
        return self._ids(symbol[order], place[order], codes, lengths)

    def _ids(self, symbol: np.ndarray, place: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Replace characters outside the vocabulary by their bytes and cut at words."""
        outside = np.flatnonzero(symbol >= self.real)
        if len(outside):
            spelled = [list(chr(c).encode("utf-8", "replace")) for c in codes[place[outside]]]
            count = np.ones(len(symbol), dtype=np.int64)
            count[outside] = [len(b) for b in spelled]
            at = np.repeat(np.isin(np.arange(len(symbol)), outside), count)
            symbol, place = np.repeat(symbol, count), np.repeat(place, count)
            symbol[at] = self.vocabulary.byte_ids[[b for char in spelled for b in char]]
        ends = np.searchsorted(place, np.cumsum(lengths)) * 4
        flat = symbol.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text with the end id last; null counts as empty."""
        end = np.int32(self.vocabulary.end_id).tobytes()
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            words = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
            waiting.append(words)
            held += len(words)
            if held >= CHUNK_WORDS:
                yield from self._encode_words(waiting, end)
                waiting, held = [], 0
        yield from self._encode_words(waiting, end)

    def _encode_words(self, texts: list[list[str]], end: bytes) -> Iterator[np.ndarray]:
        if len(self.store) > STORED_WORDS:
            self.store.clear()
        new = list(set().union(*texts) - self.store.keys())
        if new:
            self.store.update(zip(new, self.merge(new), strict=True))
        for words in texts:
            yield np.frombuffer(b"".join(map(self.store.__getitem__, words)) + end, dtype=np.int32)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decoder(vocabulary: Vocabulary):
    """A function from ids to text. The space put before a text when encoding
    goes, control ids give nothing, and each byte that is no UTF-8 gives U+FFFD."""
    codecs.register_error("each-byte", _each_byte)
    spelled = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
    for byte, i in enumerate(vocabulary.byte_ids.tolist()):
        spelled[i] = bytes([byte])
    for i in vocabulary.control_ids:
        spelled[i] = b""
    spelled[vocabulary.unknown_id] = " ⁇ ".encode()
    spaced = {i for i, p in enumerate(vocabulary.pieces) if p.startswith(SPACE)}

    control = np.array(sorted(vocabulary.control_ids), dtype=np.int32)

    def decode(ids: np.ndarray | None) -> str | None:
        if ids is None:
            return None
        shown = ~np.isin(ids, control)
        parts = np.split(ids, np.flatnonzero(~shown)) if not shown[:-1].all() else [ids]  # bytes never join across a control id
        text = "".join(b"".join(map(spelled.__getitem__, part.tolist())).decode("utf-8", "each-byte") for part in parts)
        return text[1:] if shown.any() and int(ids[shown.argmax()]) in spaced else text

    return decode


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text column as ``array<int>``, the end id last. A null or
    empty text gives the end id alone."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts)), index=texts.index, dtype=object)

    return F.pandas_udf(run, T.ArrayType(T.IntegerType()))(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of piece ids; null stays null."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_text = decoder(vocabulary)
        for batch in batches:
            yield batch.map(to_text)

    return F.pandas_udf(run, T.StringType())(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` as :func:`encode` gives them, and ``decoded``, their text. One Python
    worker does both; the two functions in a row hold two workers in every task."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, to_text = Encoder(vocabulary), decoder(vocabulary)
        for texts in batches:
            ids = pd.Series(list(encoder.encode(texts)), index=texts.index, dtype=object)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(to_text)})

    return F.pandas_udf(run, "ids array<int>, decoded string")(text)
