"""Encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from chipledger.llm import pieces

ODD = [
    "", " ", "  ", "a", "\n", " \n ", "▁a ▁b", "  a   b  ", "漢字仮名交じり文は空白がない", "👩‍👩‍👧 x", "a" * 25, "x\ty\r\n",
    "\x00a", "<s> </s> <unk> <0x41>", "ﬁ é", " ⁇ ", "�", "ab" * 3000, "0123456789" * 30, "-" * 70,
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_matches_library(model):
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model), pieces.Vocabulary.load(model)
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("ab c\n▁1é漢=-.,_\"ABth eriong   ", k=draw.randrange(60))) for _ in range(3000)]
    encoded = list(pieces.Encoder(vocabulary).encode(texts))
    assert [ids.tolist() for ids in encoded] == library.encode(texts, add_eos=True)
    decode = pieces.decoder(vocabulary)
    assert [decode(ids) for ids in encoded] == [library.decode(ids.tolist()) for ids in encoded]
    for _ in range(3000):
        ids = [draw.randrange(draw.choice([259, 32000])) for _ in range(draw.randrange(12))]
        assert decode(np.array(ids, dtype=np.int32)) == library.decode(ids)


def test_columns(spark, model):
    vocabulary = pieces.Vocabulary.load(model)
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD])], "id long, text string")
    ids = texts.withColumn("ids", pieces.encode(texts["text"], vocabulary))
    rows = ids.withColumn("back", pieces.decode(ids["ids"], vocabulary)).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert row["ids"][-1] == vocabulary.end_id
        assert row["back"] == (row["text"] or "").replace("▁", " ")


def test_round_trip_takes_one_python_worker(spark, model, capsys):
    vocabulary = pieces.Vocabulary.load(model)
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD])], "id long, text string")
    both = texts.select("id", "text", pieces.round_trip(texts["text"], vocabulary).alias("pieces")).select("id", "text", "pieces.*")
    apart = texts.withColumn("ids", pieces.encode(texts["text"], vocabulary))
    apart = apart.withColumn("decoded", pieces.decode(apart["ids"], vocabulary))
    assert sorted(both.collect(), key=lambda r: r["id"]) == sorted(apart.collect(), key=lambda r: r["id"])
    both.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
