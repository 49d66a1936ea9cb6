import math
import random
import re
from collections import Counter

from fleetpulse.llm import search as module
from fleetpulse.llm.search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n, total = sum(size > 0 for size in lengths), sum(lengths)
    holding = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scores = []
        for (doc_id, counts), size in zip(counted, lengths, strict=True):
            score = 0
            for t in set(terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                norm = 100 - 50 + 50 * size * n // total
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * norm))
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item_id, rank, doc_id if known else None, -score


def check(spark, docs, items, top):
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, terms int").repartition(3)
    asked = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, rank int")
    got = [tuple(r) for r in search(table, asked, top).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(docs, items, top), key=repr)


def test_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "A_b", "x-1", "İ"]
    often = [1 / (i + 1) for i in range(len(words))]

    def text(longest):
        return rng.choice([" ", ".", "\n"]).join(rng.choices(words, often, k=rng.randint(0, longest)))

    docs = [(i, text(rng.choice([5, 60, 900]))) for i in range(700)]
    docs += [(i, "w1 W2 w3") for i in range(1000, 1100)] + [(None, "w3 w4"), (7, "w3 w4"), (7, "w3 w4"), (8, None), (9, "")]
    docs.append((10, "w5 w200 " * 200_000))
    items = [(i, text(40)) for i in range(30)] + [(50, None), (51, "unheard"), (None, "w3 w4")]
    check(spark, docs, items, 7)
    # Narrow sketches make loose bounds, and small passes make many of them; neither may change results.
    monkeypatch.setattr(module, "PASS_TERMS", 150)
    monkeypatch.setattr(module, "WIDTH", 8)
    check(spark, docs, items, 50)


def test_empty_tables(spark):
    check(spark, [], [(1, "a")], 5)
    check(spark, [(1, "a")], [], 5)
    check(spark, [(1, None)], [(1, "a")], 5)
