"""Licence detection with a positional index of rare words.

Each licence is a template: the words of a characteristic passage, some of which
form a key phrase that must be there.  The index knows, for the rarest words of
each template, where in the template they stand.  A file's occurrences of such
words vote for the place at which a template would begin; where enough of them
agree, the key phrase is compared word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table

#: Short statements; every place where one stands is reported.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Passages of licence texts and notices: label, passage, key phrase.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "the terms of the gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "the terms of the gnu affero general public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 3 0 unported license", "creative commons attribution 3 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", "creative commons attribution noderivatives"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial 4 0"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", "creative commons attribution noncommercial noderivatives"),
]
#: Names after "SPDX-License-Identifier:", as words.
IDENTIFIERS = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gpl 2 0": "gpl",
    "gpl 3 0": "gpl",
    "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl",
    "agpl 3 0": "agpl",
    "mpl 2 0": "mpl-2",
    "isc": "isc",
    "unlicense": "unlicense",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
}
PASSAGES += [(label, text := f"spdx license identifier {name}", text) for name, label in IDENTIFIERS.items()]
#: Words of a template that are indexed, rarest first, and the share that must agree on a place.
RARE_WORDS = 6
AGREEING = 0.5

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class LicenceIndex:
    """Postings of the templates' rarest words: word -> (template, position)."""

    def __init__(self):
        statements = [(label, phrase, phrase) for phrase, label in PHRASES.items()]
        self.templates = []
        for label, passage, key in [*statements, *PASSAGES]:
            words, key = passage.encode().split(), key.encode().split()
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.templates.append((label, words, at, key))
        documents = Counter(chain.from_iterable(set(words) for _, words, _, _ in self.templates))
        self.idf = {w: math.log((1 + len(self.templates)) / n) for w, n in documents.items()}
        self.postings, self.needed = defaultdict(list), []
        for number, (_, words, _, _) in enumerate(self.templates):
            full = number < len(PHRASES)  # a statement is found by its rarest word alone
            rarest = sorted(set(words), key=lambda w: (-self.idf[w], -len(w), w))[: 1 if full else RARE_WORDS]
            places = [i for i, w in enumerate(words) if w in rarest]
            for i in places:
                self.postings[words[i]].append((number, i))
            self.needed.append(AGREEING * sum(self.idf[words[i]] for i in places))

    def scan(self, text: bytes) -> tuple:
        """Words, statement places (count, first, last), labels of both kinds, best match."""
        words = WORD.findall(text.lower())
        votes = defaultdict(float)
        for i, word in enumerate(words):
            if word in self.postings:
                for template, at in self.postings[word]:
                    votes[template, i - at] += self.idf[word]
        places, stated, found, score = [], set(), set(), 0.0
        for (template, start), weight in votes.items():
            label, expected, at, key = self.templates[template]
            begin = start + at
            if weight < self.needed[template] or begin < 0 or words[begin : begin + len(key)] != key:
                continue
            if template < len(PHRASES):
                places.append(start)
                stated.add(label)
            here = words[max(start, 0) : start + len(expected)]
            lined_up = zip(expected[max(-start, 0) :], here, strict=False)
            score = max(score, sum(a == b for a, b in lined_up) / len(expected))
            found.add(label)
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(stated)), ",".join(sorted(found)), score


@cache
def licence_index() -> LicenceIndex:
    return LicenceIndex()


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


TYPES = ["long", "long", "long", "long", "string", "string", "double"]


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    index = licence_index()
    for texts in batches:
        found = pd.DataFrame([index.scan(t or b"") for t in texts], columns=COLUMNS)
        yield found.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with what licences it names.

    ``n_base`` counts the places of short statements such as "under the MIT
    license", ``first_word`` and ``last_word`` are the first and last of them in
    words from 0, and ``base_labels`` names their licences.  ``labels`` adds those
    whose passages were found; ``score`` is the share of the best template's
    words that stand in place.  A null text counts as empty: no words, no labels.
    """
    fields = ", ".join(map(" ".join, zip(COLUMNS, TYPES, strict=True)))
    scan = F.pandas_udf(_scan, fields)
    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in all documents of a table root."""
    return scan_licenses(corpus_table(spark, root, "documents"))
