import re
from itertools import permutations

from chipledger.llm import filter_audit


def failures(rows):
    """Letters of the filters that each row fails, one rule after the other."""
    found = []
    for number, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any(i is not None and (number is None or i < number) and (other or "") == text for i, other, *_ in rows)
        rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
        found.append({letter for letter, failed in zip("ABCDE", rules, strict=True) if failed})
    return found


def by_hand(rows, labels):
    fails, expected = failures(rows), {}
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    for part in {lang or "" for *_, lang in rows}:
        own = [(row[0], failed) for row, failed in zip(rows, fails, strict=True) if (row[2] or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                removals[letter] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in failed for _, failed in own) - len(removed),
                    sum(failed == {letter} for _, failed in own), sum(i in good for i in removed), sum(i in toxic for i in removed),
                ]
        for (of, order, step), numbers in expected.items():
            if of == part:
                numbers.append(removals[order[step - 1]])
    return {key: tuple(numbers) for key, numbers in expected.items()}


def test_matches_filters_run_in_every_order(spark):
    """Made-up texts on both sides of every rule, copies across parts, spaces of
    all kinds, nulls and a repeated row."""
    plain = " ".join(f"w{i}" for i in range(200))
    texts = [
        plain, plain, plain + "\n", plain[:-5], "w " * 199 + "w", plain + " x" * 201, plain + " x" * 200, "A" * 30 + plain, "Ab \x0b\x0c\r\t c", "#", "", " ", None,
        None, "ß é   " * 300, "a&b " + plain, plain, "A" * 3 + "b" * 97, "A" * 4 + "b" * 96, "x" * 100_000,
    ]
    rows = [(100 - i, text, (None, "de", "en", "")[i % 4]) for i, text in enumerate(texts)]
    rows += [rows[4], rows[4], (None, plain, "de"), (None, "only once", "en")]
    labels = [(i, i % 2, (i // 2) % 2) for i in range(80, 96)] + [(96, None, 1), (97, 1, None)]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, lang string, good int")
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == by_hand(rows, labels)
    assert len(found) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
