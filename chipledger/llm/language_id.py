"""Language of a text: the family first, then one of its languages.

Linear support vector machines on hashed letter sequences decide. One machine
per family picks the family; within it, one machine per pair of languages
votes. All machines are scored in one pass over a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Families of language codes. A code that is missing forms its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
BUCKETS_LOG2 = 12
#: Lengths of letter sequences in bytes, and multipliers that hash them.
SEQUENCES, MULTIPLIERS = (2, 3, 4), (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
#: Labelled documents per language that the machines learn from, about.
TRAINING_ROWS = 500
CHUNK_BYTES = 2_000_000
#: Other ASCII characters than letters count as a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def family(language: str) -> str:
    code = language.lower().split("-")[0].split("_")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), code)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@F.pandas_udf(T.BooleanType())
def lettered(texts: pd.Series) -> pd.Series:
    """:func:`has_letter` of a text column."""
    return pd.Series([has_letter(text) for text in texts], index=texts.index, dtype=bool)


def _hashed(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text begins in the joined bytes, and for each sequence length
    the bucket of the sequence at every byte."""
    coded = [b" " + t.lower().encode("utf-8", "replace") + b"    " for t in texts]
    flat = LETTERS[np.frombuffer(b"".join(coded), dtype=np.uint8)]
    starts = np.cumsum([0, *map(len, coded[:-1])])
    hashes, total = [], np.zeros(len(flat), dtype=np.uint32)
    for i, multiplier in enumerate(MULTIPLIERS):
        total[: len(flat) - i] += flat[i:] * np.uint32(multiplier)
        if i + 1 in SEQUENCES:
            hashes.append(((total * np.uint32(0x9E3779B1 + 2 * i)) >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int32))
    return starts, hashes


def frequencies(texts: list[str]) -> np.ndarray:
    """Share of each bucket in each text, one row per text."""
    rows = np.zeros((len(texts), 1 << BUCKETS_LOG2), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        _, hashes = _hashed([text])
        row += np.bincount(np.concatenate(hashes), minlength=len(row)) / len(hashes[0])
    return rows


def separate(rows: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine: squared hinge
    loss, both classes weighing the same, by accelerated gradient steps."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = (np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())).astype(np.float32)
    probe = np.ones(rows.shape[1], dtype=np.float32)
    for _ in range(10):
        probe = rows.T @ (weight * (rows @ probe))
        probe /= np.linalg.norm(probe)
    step = 1 / (2 * (float(np.linalg.norm(rows.T @ (weight * (rows @ probe)))) + 1) + penalty)
    now = ahead = np.zeros(rows.shape[1] + 1, dtype=np.float32)
    for i in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead[:-1] + ahead[-1])) * weight * sign
        slope = np.append(penalty * ahead[:-1] - 2 * rows.T @ short, -2 * short.sum())
        last, now = now, ahead - step * slope
        ahead = now + i / (i + 3) * (now - last)
    return now[:-1], float(now[-1])


@dataclass(frozen=True)
class Model:
    """Machines as columns of ``weights``: first one per family (none if there
    is one family), then one per pair of languages of a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and score of each text. The score is the lower of the
        chances, by margin, of the family and of the language within it."""
        chunk, held = [], 0
        for text in texts:
            chunk.append(text)
            held += len(text or "")
            if held > CHUNK_BYTES:
                yield from self._predict(chunk)
                chunk, held = [], 0
        yield from self._predict(chunk)

    def _predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        readable = [t for t in texts if has_letter(t)] if self.families else []
        margins = iter(self._margins(readable) if readable else [])
        for text in texts:
            yield self._decide(next(margins)) if self.families and has_letter(text) else (UNKNOWN, 0.0)

    def _margins(self, texts: list[str]) -> np.ndarray:
        starts, hashes = _hashed(texts)
        lengths = np.diff(np.append(starts, len(hashes[0])))
        sums = [[np.add.reduceat(w[h], starts) for h in hashes] for w in self.weights]
        return np.array([np.sum(s, axis=0) / lengths for s in sums]).reshape(len(self.weights), len(texts)).T + self.offsets

    def _decide(self, margins: np.ndarray) -> tuple[str, float]:
        chance = lambda margin: 1 / (1 + np.exp(-2.0 * np.clip(margin, -20, 20)))
        own = margins[: len(self.families)] if len(self.families) > 1 else np.array([20.0])
        best = int(np.argmax(own))
        votes = {language: [] for language in self.families[best]}
        for (one, other), margin in zip(self.pairs, margins[len(own) if len(self.families) > 1 else 0 :], strict=True):
            if one in votes:
                votes[one].append(margin)
                votes[other].append(-margin)
        won = max(votes, key=lambda v: (sum(m > 0 for m in votes[v]), sum(votes[v])))
        return won, float(min([chance(own[best]), *map(chance, votes[won])]))


def fit(languages: list[str], texts: list[str]) -> Model:
    """Fit a model to labelled texts."""
    known = sorted(set(languages))
    families: dict[str, list[str]] = {}
    for language in known:
        families.setdefault(family(language), []).append(language)
    groups = list(families.values())
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    labels, rows = np.array(languages, dtype=object), frequencies(texts)
    scale = 1 / (np.sqrt(rows.mean(axis=0)) + 1e-3) if len(rows) else np.ones(1 << BUCKETS_LOG2)
    rows *= scale.astype(np.float32)
    tasks = [(np.isin(labels, group), None) for group in groups] if len(groups) > 1 else []
    tasks += [(labels == one, np.isin(labels, [one, other])) for one, other in pairs]
    machines = [separate(rows, positive) if among is None else separate(rows[among], positive[among]) for positive, among in tasks]
    weights = np.array([w * scale for w, _ in machines], dtype=np.float32).reshape(len(machines), 1 << BUCKETS_LOG2)
    return Model(groups, pairs, weights, np.array([b for _, b in machines]))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to ``doc_id, text, lang``. Rows without a language (null or
    ``und``) or a letter are left out, and about ``rows`` per language are drawn
    by hash. If none is left, the model has no families and tells no language."""
    labelled = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return fit([], [])
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, rows / r["count"]))])
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    draw = F.pmod(key, F.lit(1_000_000)) / 1_000_000
    sample = [r for r in labelled.where(draw < rates[F.col("lang")]).orderBy("doc_id").select("lang", "text").collect() if has_letter(r["text"])]
    return fit([r["lang"] for r in sample], [r["text"] for r in sample])


def identify(text: Column, model: Model) -> Column:
    """Struct ``lang, score`` of a text column. A null text or one without any
    letter gives ``und`` with score 0."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(model.predict(texts)), columns=["lang", "score"], index=texts.index)

    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.pandas_udf(run, schema)(text)
