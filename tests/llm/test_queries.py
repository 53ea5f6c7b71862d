"""The operators over a folder of tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from chipledger.llm import queries
from .test_ngram_join import brute_force

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = ["assign", "access", "hex"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {row["doc_id"]: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(found, key):
    rows = found.collect()
    indexed = {row[key]: row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    lower = {i: (row["text"] or "").encode().lower() for i, row in documents.items()}
    for i, text in lower.items():
        groups[text].append(i)
    found = by_id(queries.exact_duplicates(spark, folder), "doc_id")
    want = {i: (i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in lower.items()}
    assert {i: tuple(row) for i, row in found.items()} == want


def test_piece_round_trip(spark, folder, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    found = by_id(queries.piece_round_trip(spark, folder), "doc_id")
    assert found.keys() == documents.keys()
    for i, row in found.items():
        ids = library.encode(documents[i]["text"] or "", add_eos=True)
        assert tuple(row) == (i, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))


def test_source_mix(spark, folder, documents):
    size = {i: len(WORD.findall(row["text"] or "")) for i, row in documents.items()}
    own = Counter()
    for i, row in documents.items():
        own[row["source"]] += size[i]
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(own, key=lambda s: (s is None, s or "")))}
    target, free, rest = {}, set(own), 1.5 * sum(own.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * own[s]}
        target |= {s: 2.0 * own[s] for s in full} if full else share
        rest, free = rest - sum(2 * own[s] for s in full), free - full if full else set()
    found = by_id(queries.source_mix(spark, folder), "doc_id")
    assert found.keys() == documents.keys()
    taken = Counter()
    for i, row in found.items():
        source = documents[i]["source"]
        assert (row["size"], row["source_size"]) == (size[i], own[source]) and row["target"] == pytest.approx(target[source])
        assert 0 <= row["taken"] <= 2 * size[i]
        taken[source] += row["taken"]
    assert all(abs(taken[source] - target[source]) <= 1 for source in own)


def test_near_duplicate_documents(spark, folder, documents):
    ids = sorted(documents)
    found = by_id(queries.near_duplicate_documents(spark, folder), "doc_id")
    want = brute_force([documents[i]["text"] for i in ids])
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in ids] == [(n, ids[root]) for n, root in want]


def test_warc_round_trip(spark, folder):
    payload = {row["page_id"]: (row["html"] or "").encode() for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {text: i for i, text in sorted(payload.items())}
    found = by_id(queries.warc_round_trip(spark, folder), "page_id")
    digest = lambda text: b32encode(hashlib.sha1(text).digest()).decode()
    kind = lambda i, text: ("response", None) if last[text] == i else ("revisit", last[text])
    assert {i: tuple(row) for i, row in found.items()} == {i: (i, len(t), digest(t), *kind(i, t)) for i, t in payload.items()}


def test_url_verdicts(spark, folder):
    """Hosts, paths and the verdicts that rules decide."""
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {row["page_id"]: row["url"] for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = by_id(queries.url_verdicts(spark, folder), "page_id")
    assert found.keys() == urls.keys()
    for i, row in found.items():
        after = (urls[i] or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h + p, verdict) for (h, p), verdict in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, row["verdict"]))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)
        assert verdict in ("allow", "block")


def test_vector_duplicates(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    usable = lambda row: row["label"] is not None and row["embedding"] and None not in row["embedding"]
    fit = [row for row in rows if usable(row) and np.isfinite(row["embedding"]).all() and any(row["embedding"])]
    vectors = np.array([row["embedding"] for row in fit], dtype=np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([row["label"] for row in fit])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = {row["vec_id"]: int(n) for row, n in zip(fit, near.sum(axis=1), strict=True)}
    found = by_id(queries.vector_duplicates(spark, folder), "vec_id")
    assert {i: row["n_links"] for i, row in found.items()} == {row["vec_id"]: links.get(row["vec_id"], 0) for row in rows}
