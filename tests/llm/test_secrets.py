"""All credentials here are made up for the tests."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

from fleetpulse.llm.secrets import above_limit, find_spans, scan_secrets, secret_places

BASE64 = string.ascii_letters + string.digits + "+/"


def kinds(text):
    return [(k, text[a:b]) for a, k, b in find_spans(text)]


def expected_forms(text):
    """Known forms, straight from their definitions: leftmost matches first, short ones dropped after."""
    keyword = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(keyword, text, re.I | re.A) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def test_known_forms(spark):
    rng = random.Random(3)
    parts = ["token", "API_KEY", "apikey", "ſecret", "secret", "=", ":", " ", '"', "a1", "AKIA", "AKIAZZ9", "é", "😀", "abcdef01", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "x" * 500_000 + " secret: hunter22", "token=api_key:abcdefgh"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    rows = scan_secrets(docs.union(docs.limit(1))).collect()
    assert len(rows) == len(texts) + 1
    names = ["assign", "access", "hex"]
    for r in rows:
        got = [(s.start, names.index(s.kind), s.end) for s in r.secrets if s.kind in names]
        assert got == expected_forms(texts[r.doc_id] or "")
    assert scan_secrets(docs.limit(0)).count() == 0


def test_windows_equal_entropy_from_scratch():
    rng = random.Random(8)
    for _ in range(300):
        size = rng.choice([4, 24])
        text = "".join(rng.choices(BASE64[: rng.choice([2, 20, 64])], k=rng.randint(size, 60)))
        windows = [Counter(text[i : i + size]).values() for i in range(len(text) - size + 1)]
        most = max(-sum(n / size * math.log2(n / size) for n in counts) for counts in windows)
        assert above_limit(text, size, most - 1e-6) and not above_limit(text, size, most + 1e-6)


def test_random_strings_are_told_from_names():
    rng = random.Random(5)
    secrets = ["".join(rng.choices(BASE64, k=40)) for _ in range(500)]
    found = sum(any(k == 4 for k, _ in kinds(f"key is '{s}' here")) for s in secrets)
    assert found >= 475
    upper = ["".join(rng.choices("0123456789ABCDEF", k=40)) for _ in range(200)]
    assert sum(kinds(f"<{s}>") == [(3, s)] for s in upper) >= 190
    words = ["user", "Account", "get", "Response", "timeout", "Max", "value", "2", "V3", "index", "Table", "Http", "12"]
    names = [rng.choice(["", "_", "-", "/"]).join(rng.choices(words, k=9)) for _ in range(500)]
    assert not any(find_spans(name) for name in names)


def test_allow_list():
    blob = "q7RzW1xP0vKj3MfT8sYb5NdGh2LcZe9u"
    assert kinds(blob) == [(4, blob)]
    for text in [f"sha256-{blob}", f'"integrity": "{blob}"', f"commit {blob}", f"EXAMPLE{blob}"]:
        assert kinds(text) == []
    assert kinds("123E4567-E89B-12D3-A456-426614174000") == []
    assert kinds("F0" * 20) == [] == kinds("A" * 10_000 + "b1")


def test_places_as_text(spark):
    key = "A1B2C3D4" * 5
    text = f"é secret={'0a' * 16} {key}"
    rows = secret_places(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    digest = sha256(b"assign:2:41,hex:9:41").hexdigest()
    assert tuple(rows[0]) == (1, 1, 0, 1, digest, "assign:2:41,hex:9:41")
    assert tuple(rows[1]) == (2, 0, 0, 0, sha256(b"").hexdigest(), "")
