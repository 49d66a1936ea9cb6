import random
from collections import Counter

import numpy as np

from fleetpulse.llm.runindex import RunIndex
from fleetpulse.llm.suffixdedup import remove_repeated_passages


def test_match_lengths_equal_comparing_all_suffixes():
    rng = random.Random(1)
    for size in (1, 2, 9, 60, 150):
        for letters in (b"a", b"ab", b"abcd\x00\xff"):
            text = bytes(rng.choice(letters) for _ in range(size))
            text += text[: size // 2]
            common = lambda i, j: next((n for n in range(len(text)) if max(i, j) + n == len(text) or text[i + n] != text[j + n]), 0)
            want = [max((common(i, j) for j in range(len(text)) if j != i), default=0) for i in range(len(text))]
            assert RunIndex(np.frombuffer(text, np.uint8)).match_lengths().tolist() == want


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(d) else 0, kept))
    return out


def test_equals_comparing_all_strings(spark):
    rng = random.Random(8)
    make = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    common = [make(rng.choice([150, 199, 230, 700])) for _ in range(8)]
    texts = [None, "", "x" * 199, "x" * 450, "ab" * 300, make(900)]
    for _ in range(60):
        parts = [rng.choice([make(rng.randint(0, 300)), rng.choice(common)]) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    texts += [texts[-1], texts[-2] + "!", texts[-3][1:]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    want = expected(texts)
    for limit in (4096, 2):
        got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, limit).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_repeated_rows_count_once(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a" + text[:150])], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_passages(docs).collect()) == [151, len(text), len(text)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
