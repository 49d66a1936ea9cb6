import random
import re

from pyspark.sql import functions as F

from fleetpulse.llm.decontaminate import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        if item is None or not w:
            continue
        for i in range(max(1, len(w) - 12)):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        w = words(text)
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                ids = windows.get(tuple(w[i : i + n]))
                if ids:
                    hit |= set(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def check(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("words", F.lit("other"))
    b = spark.createDataFrame(items, "item_id long, text string").withColumn("place", F.lit(1))
    got = find_contamination(d, b).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got]
    assert sorted(got, key=str) == expected(docs, items)
    kept = drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert kept.count() == sum(not r[4] for r in expected(docs, items))


def test_equals_brute_force_on_shared_spans_of_every_length(spark):
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(12)] + ["É", "ÉÀ", "7"]
    line = lambda n: [rng.choice(pool) for _ in range(n)]
    items = [(i, line(rng.randint(13, 40))) for i in range(12)]
    docs = []
    for i in range(150):
        w = line(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(items)[1]
            a, n = rng.randrange(len(source)), rng.randint(8, 20)
            at = rng.randint(0, len(w))
            w[at:at] = source[a : a + n]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w).title()))
    check(spark, docs, [(i, " ".join(w)) for i, w in items])


def test_short_repeated_and_missing_rows(spark):
    long = " ".join(f"x{i}" for i in range(13))
    docs = [
        (1, None), (2, ""), (3, "!!"), (4, "one two three"), (5, "two ONE two"), (None, long),
        (6, long), (6, long), (6, "clean text"), (7, "aa " * 3000), (8, long + " pad" * 300),
    ]
    items = [(1, "two"), (2, "one two"), (2, "one two"), (3, long), (4, None), (5, ""), (None, "clean"), (6, "aa " * 13)]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, [], items)
