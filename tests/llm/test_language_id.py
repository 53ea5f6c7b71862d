import os

import pytest

from chipledger.llm import language_id, queries


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder)
    assert found.count() == docs.count()
    scored = found.where("held_out AND lang_pred <> 'und'").join(docs.where("lang IS NOT NULL"), "doc_id").collect()
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert sum(row["lang"] == row["lang_pred"] for row in scored) >= 0.97 * len(scored) > 0


def test_odd_texts():
    model = language_id.fit(["en", "en", "de", "fr"], ["the cat and the dog", "this is the end", "der Hund und die Katze", "le chat et la souris"])
    texts = ["the dog", None, "", "123 !?", "²", "Ж" * 5, "die und der " * 300_000]
    found = list(model.predict(texts))
    assert [language for language, _ in found[:5]] == ["en", "und", "und", "und", "und"]
    assert found[5][0] in {"en", "de", "fr"} and found[6][0] == "de"
    assert model.families == [["de", "en"], ["fr"]]


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)], [(1, "some text", "en")]])
def test_few_labels(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    (found,) = language_id.train(docs).predict(["a text"])
    assert found[0] == ("en" if rows and rows[0][2] else "und")
