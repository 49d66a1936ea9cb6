import random
from hashlib import sha256

from pyspark.sql import functions as F

from fleetpulse.llm.manifest import audit

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string, rank int, path string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*[row[c] for c in FIELDS[:4]], text]
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Top node and, per node, the siblings' digests from the bottom up and the fold of another leaf."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[i].append((run[: at % 8], run[at % 8 + 1 :]))
            places[i] = at // 8
        nodes = [hashed(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row["lang"], []).append((row["doc_id"], leaf(row, row["text"]), leaf(row, row["found"])))
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    for group in by_lang.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = [tree([r[1] for r in by_lang[lang]]) for lang in langs]
    root, upper = tree([t[0] for t in trees])
    for lang, (subroot, proofs), above in zip(langs, trees, upper, strict=True):
        for (doc_id, digest, found), below in zip(by_lang[lang], proofs, strict=True):
            path = [*below, *above]
            folded = found
            for before, after in path:
                folded = hashed(*before, folded, *after)
            proof = hashed(*[d for before, after in path for d in [*before, *after]])
            yield doc_id, digest, subroot, root, proof, folded, folded == root


def check(spark, rows):
    docs = spark.createDataFrame([tuple(r[c] for c in [*FIELDS, "found"]) + (1, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in audit(docs, F.col("found")).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def document(doc_id, lang, text, found):
    return {"doc_id": doc_id, "source": "web", "lang": lang, "n_chars": 3, "text": text, "found": found}


def test_every_proof_leads_to_the_root(spark):
    rng = random.Random(1)
    langs = [None, "", "de", "en", "en", "en", "é", "Z", *[f"x{i}" for i in range(9)]]
    rows = [document(i * 3, rng.choice(langs), text := rng.choice(["Añb", "", None, "long " * 9000]), text) for i in range(600)]
    for row in rng.sample(rows, 200):
        row["found"] = rng.choice(["changed", None])
    rows += [{**rows[0], "doc_id": None, "source": None, "n_chars": None}, document(0, "en", "other", "other")]
    check(spark, rows + rows[:1])


def test_small_tables(spark):
    one = document(1, None, "a", "A")
    check(spark, [one])
    check(spark, [one, document(1, "en", "a", "a")])
    check(spark, [document(7, "en", "same", "same")] * 70)
    docs = spark.createDataFrame([], SCHEMA)
    assert audit(docs, F.col("found")).count() == 0
