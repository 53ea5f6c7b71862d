import random
import re

from chipledger.llm import ngram_join

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Class and set size of every text, by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_matches_brute_force(spark):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    words = lambda n: draw.choices(vocabulary, k=n)
    passage, texts = words(60), []
    for _ in range(40):
        base = words(draw.choice([1, 4, 5, 6, 12, 60, 300]))
        for _ in range(draw.randrange(1, 6)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n"]).join(copy))
    texts += [" ".join(words(80) + passage) for _ in range(150)]  # a passage that many share
    hot = words(120)
    texts += [" ".join([*hot[:i % 119], "x", *hot[i % 119 + 1 :]]) for i in range(300)]  # one large group of near copies
    texts += [None, "", " \t", "A b C", "a B c", "a b", "É a", "é a", "a b c", " ".join(words(50_000))]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in ngram_join.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_long_additions_to_a_text_that_many_share(spark):
    """What all copies have in common is frequent; what one adds is not."""
    hot = [f"w{i}" for i in range(250)]
    texts = [" ".join([*hot, f"end{i}"]) for i in range(150)]
    texts += [" ".join([*hot, *(f"own{i}x{j}" for j in range(55))]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in ngram_join.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts) == [(247, 0)] * 150 + [(301, 0)] * 40


def test_no_documents(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
