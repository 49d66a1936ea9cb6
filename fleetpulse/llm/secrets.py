"""Secrets in texts: credentials of known forms, and strings too random to be words.

Known forms are found by patterns.  Others are found by entropy: a window slides
over each long string of one character class, and counts that change by the
character that enters and the one that leaves give the Shannon entropy of every
window.  A string with a window above its class's limit is reported, unless the
allow-list knows it as harmless: ids, names made of words, placeholders, and
checksums that are called so.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED = 8
#: Patterns whose every match counts: ids of access keys, and long hexadecimal strings.
FORMS = {"access": re.compile(r"AKIA[A-Z0-9]{12,}"), "hex": re.compile(r"[0-9a-f]{32,}")}


class CharacterClass(NamedTuple):
    """Strings of one alphabet, the window that slides over them, and what a random one holds."""

    strings: re.Pattern
    window: int
    #: Bits per character.  Random strings reach about 3.7 and 4.2 in such windows, words far less.
    limit: float
    needs: tuple[re.Pattern, ...]


DIGIT, LOWER, UPPER, LETTER = (re.compile(p) for p in ("[0-9]", "[a-z]", "[A-Z]", "[A-Za-z]"))
CLASSES = {
    "random-hex": CharacterClass(re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"), 32, 3.2, (DIGIT, LETTER)),
    "random-text": CharacterClass(
        re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{24,}={0,2}"), 24, 3.9, (DIGIT, LOWER, UPPER)
    ),
}
KINDS = ["assign", *FORMS, *CLASSES]

#: UUIDs, and checksums that begin with their method's name.
PUBLIC = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|^sha\d+-")
PLACEHOLDER = re.compile(r"example|placeholder|changeme|your[-_]?|x{4}|abcdef|123456", re.IGNORECASE)
#: Parts of names such as ``readTimeout`` or ``max_value``; random strings rarely hold as long ones.
WORD_PART = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
CHECKSUM = re.compile(r"""(sha-?\d*|md5|checksum|digest|integrity|commit|etag)["']?[\s:=-]*["']?$""", re.IGNORECASE)
CHECKSUM_REACH = 40


def above_limit(text: str, size: int, limit: float) -> bool:
    """Whether some window of ``size`` characters has more than ``limit`` bits per character."""
    weight = [0.0, *[n * math.log2(n) for n in range(1, size + 1)]]
    counts = Counter(text[:size])
    repeated = sum(weight[n] for n in counts.values())
    most = size * (math.log2(size) - limit)
    for left, entered in zip(text, text[size:], strict=False):
        if repeated < most:
            return True
        n = counts[left]
        counts[left] = n - 1
        repeated += weight[n - 1] - weight[n]
        n = counts[entered]
        counts[entered] = n + 1
        repeated += weight[n + 1] - weight[n]
    return repeated < most


def harmless(string: str, before: str) -> bool:
    """Whether the allow-list knows the string, by itself or by the text right before it."""
    in_words = sum(len(part) for part in WORD_PART.findall(string))
    return bool(
        PUBLIC.search(string) or PLACEHOLDER.search(string) or CHECKSUM.search(before) or 2 * in_words > len(string)
    )


def blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of the spans."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each secret, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    for kind, pattern in FORMS.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    for kind, (strings, size, limit, needs) in CLASSES.items():
        rest = blanked(text, spans)
        for m in strings.finditer(rest):
            if all(p.search(m[0]) for p in needs) and above_limit(m[0], size, limit):
                if not harmless(m[0], text[max(m.start() - CHECKSUM_REACH, 0) : m.start()]):
                    spans.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(spans)


def _found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        found = [find_spans(text or "") for text in texts]
        yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its ``secrets``, in order.

    A secret has a kind, one of ``KINDS``, and a place: start and end in code
    points, end exclusive.  Known forms of different kinds may overlap; random
    strings are looked for outside of them.  A null text has no secrets.
    """
    scan = F.pandas_udf(_found, "array<struct<kind: string, start: int, end: int>>")
    return docs.select("doc_id", scan("text").alias("secrets"))


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(kinds))


def _places(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_places(docs: DataFrame) -> DataFrame:
    """Per document: known forms counted by kind, a digest of their places, and all places as text."""
    forms = ["assign", *FORMS]
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in forms]
    known, found = _places(_of_kinds(forms)), _places(F.col("secrets"))
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), found.alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets stand in all documents of a table root."""
    return secret_places(corpus_table(spark, root, "documents"))
