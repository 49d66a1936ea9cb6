import random
import re

import numpy as np
import xxhash

from fleetpulse.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values, max_bits):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 400))]
        for _ in range(rng.randint(1, 4)):
            texts.append(rng.choice([" ", "\n", "  "]).join(words).upper())
            if words:
                words[rng.randrange(len(words))] = "É\x1c"
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", None), (901, "", None), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = [fingerprint(t) for _, t, _ in rows]
    root = groups(prints, 2)
    names = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = [(rows[i][0], prints[i], names[root[i]]) for i in range(len(rows))]
    assert sorted(((r.doc_id, r["print"] % 2**64, r.component_id) for r in got), key=str) == sorted(want, key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({n for n in names.values() if n is not None})


def test_small_subtrees_lose_no_link(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) >> rng.choice([0, 0, 30, 56]) for _ in range(300)]
    for v in values[:150]:
        for _ in range(3):
            v ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            values.append(v)
    values = sorted(set(values))
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)), 1) for v in values], "print long, other int")
    assert len(simhash.trie_subtrees(frame, 20)) > 20
    links = simhash.near_links(frame, 2, 20)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    root = groups(values, 2)
    parts = {}
    for s, r in zip(signed, root, strict=True):
        parts.setdefault(r, set()).add(found.get(s, s))
    assert all(len(p) == 1 for p in parts.values())
    assert len({next(iter(p)) for p in parts.values()}) == len(parts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    one, two, three = ("a tale of two towns", "the price of tea rose again", "rain is due on monday")
    rows = [(1, one), (1, two), (1, two), (2, one), (2, three), (3, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, one), (1, two), (2, three)]


def test_documents_keep_columns_of_any_name(spark):
    rows = [(1, "one two three four", 5, "a"), (2, "one two three four", 6, "b"), (3, "quite another text here", 7, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text_key int, doc string")
    assert sorted(tuple(r) for r in simhash.drop_near_duplicates(docs).collect()) == [rows[0], rows[2]]
