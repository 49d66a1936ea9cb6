import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from fleetpulse.llm import langmodel
from fleetpulse.llm.eliasfano import Level, encode
from fleetpulse.llm.langmodel import document_scores, score_texts
from fleetpulse.session import checkpoint_root


def test_levels_find_exactly_their_keys():
    rng = np.random.default_rng(0)
    for bits, n in ((64, 1), (64, 40_000), (44, 9_000), (20, 3_000), (10, 900)):
        keys = np.unique(rng.integers(0, 2**bits - 1, n, dtype=np.uint64))
        level = Level(np.frombuffer(encode(keys, np.arange(len(keys)), bits), np.uint8))
        asked = np.concatenate([keys, rng.integers(0, 2**bits - 1, 5_000, dtype=np.uint64)])
        at = {int(k): i for i, k in enumerate(keys)}
        assert level.find(asked).tolist() == [at.get(int(k), -1) for k in asked]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def check_base(rows, texts):
    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in texts if not out(i) for w in words(t))
    total = sum(counts.values())
    want = []
    for i, t in texts:
        w = words(t)
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)
        want.append((i, out(i), len(w), sum(counts[x] > 0 for x in w), total, round(base, 6)))
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_model_beats_single_words_on_held_out_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = document_scores(spark, root).collect()
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    check_base(rows, texts)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "É x\x1cy \n"), (3, "É x\x1cy \n"), (None, "x"), (4, "w " * 20000)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, score int")
    check_base(score_texts(docs).collect(), texts)
    nothing = docs.filter("doc_id IS NULL")
    assert [r.base_score for r in score_texts(nothing).collect()] == [0.0]
    assert score_texts(docs.limit(0)).count() == 0


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(2, "a b c"), (None, "a b c"), (None, "c b a")], "doc_id long, text string")
    got = sorted(r.score for r in score_texts(docs).collect() if r.doc_id is None)
    # A seen successor has the discounted count of 1 - 0.75; all successors share the rest by their words' frequency.
    rest = 0.75 * 2 / 9
    assert np.allclose(got, [4 * math.log10(rest), 4 * math.log10(0.25 + rest)])


def expected_score(counts, pairs, text):
    w, total = words(text), 0.0
    for first, second in zip([w[-1], *w], w, strict=False):
        successors = {b: 0.25 * 10 ** (math.floor(math.log10((n - 0.75) / 0.25) * 24) / 24) for (a, b), n in pairs.items() if a == first}
        left = 1 - sum(successors.values()) / counts[first] if counts[first] else 1
        single = (counts[second] + 1) / (sum(counts.values()) + len(counts) + 1)
        total += math.log10(successors.get(second, 0) / max(counts[first], 1) + left * single)
    return total


def test_blocks_of_any_size_give_the_same_model(spark, monkeypatch):
    rng = np.random.default_rng(1)
    # Every other word is the same, so that its successors are spread over blocks.
    texts = [(i, " ".join(f"the w{j}" for j in rng.zipf(1.3, 40) % 300)) for i in range(60)]
    learned = [words(t) for i, t in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([t[-1], *t], t, strict=False))
    want = [expected_score(counts, pairs, t) for _, t in texts]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    for size in (1 << 24, 500):
        monkeypatch.setattr(langmodel, "BLOCK_TEXT", size)
        monkeypatch.setattr(langmodel, "READ_TEXT", size)
        rows = score_texts(docs).collect()
        check_base(rows, texts)
        assert np.allclose([r.score for r in sorted(rows, key=lambda r: r.doc_id)], want, rtol=1e-6)


def test_only_the_levels_are_written(spark):
    rng = np.random.default_rng(2)
    texts = [(i, " ".join(map(str, rng.integers(0, 20_000, 5_000)))) for i in range(60)]
    folder = checkpoint_root(spark).removeprefix("file:")
    written = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    before = written()
    score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert written() - before < sum(len(t) for _, t in texts)
