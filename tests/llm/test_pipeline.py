"""The stages on invented documents."""

from collections import Counter

import pytest

import corpus_pipeline


def test_stages_keep_what_is_clean(spark):
    clean = {i: " ".join(f"word{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(120)) for i in range(6)}
    rows = [(i, text, "en", "web", len(text)) for i, text in clean.items()]
    rows += [(10, clean[0], "en", "web", 1), (11, clean[1] + " more", "en", "web", 1), (12, "123 456", "en", "web", 1), (13, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert corpus_pipeline.STAGES[-1][1] is stage or result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), result.schema)
        kept.append(sorted({row["doc_id"] for row in docs.collect()}))
    assert kept == [[0, 1, 2, 3, 4, 5, 10, 11], [1, 2, 3, 4, 5, 10, 11], *[[1, 2, 3, 4, 5, 10]] * 3]
    assert all(row["intact"] for row in docs.collect())


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_languages_stay(spark, lang):
    texts = ["some words", "слова", "123 456", "", None]
    docs = spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(row["doc_id"] for row in corpus_pipeline.keep_readable(spark, docs, "").collect()) == [0, 1]


def test_repeated_and_missing_ids(spark):
    """Rows delivered three times count once; other texts with the same id or none stay."""
    text = lambda i: " ".join(f"word{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(120))
    rows = [(7, text(0))] * 3 + [(7, text(1)), (7, text(2)), (None, text(3)), (None, text(3)), (None, text(4)), (None, text(0)), (8, text(5))]
    rows += [(9, text(1) + " more")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = lambda: sorted(((row["doc_id"], row["text"]) for row in docs.collect()), key=lambda row: row[1])
    docs = corpus_pipeline.keep_distinct(spark, docs, "")
    distinct = [(7, text(0)), (7, text(1)), (9, text(1) + " more"), (7, text(2)), (None, text(3)), (None, text(4)), (8, text(5))]
    assert kept() == distinct
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    docs = corpus_pipeline.keep_dissimilar(spark, docs, "")
    left = kept()
    assert len(left) == 6 and set(left) < set(distinct) and {(7, text(0)), (7, text(2))} < set(left)
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    docs = corpus_pipeline.mix_sources(spark, docs, "")
    mixed = Counter(kept())
    assert set(mixed) == set(left) and sum(mixed.values()) == 9  # one and a half times the words


def test_columns_of_any_name_pass_through(spark):
    """Columns named like those that the stages add keep their values."""
    text = lambda i: " ".join(f"word{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(120))
    rows = [(i, text(i % 3), "en", "web", *[f"own {i}"] * 6) for i in range(4)]
    columns = ["doc", "key", "digest", "rows", "copies", "id"]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'{c} string' for c in columns)}")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert {tuple(row) for row in docs.collect()} == set(rows[1:])
