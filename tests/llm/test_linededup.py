import random
import re

from fleetpulse.llm import linededup
from fleetpulse.llm.linededup import drop_repeated_lines


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(rows):
    seen, out = [], []
    for doc_id, text in rows:
        left = []
        for line in (text or "").split("\n"):
            long = len(line) >= linededup.MIN_CHARS
            near = long and any(len(o) >= linededup.MIN_CHARS and within_one_edit(line, o) for o in seen)
            if not near and line not in seen:
                left.append(line)
            if re.search(r"\S", line, re.ASCII):
                seen.append(line)
        out.append((doc_id, None if text is None else "\n".join(left)))
    return out


def test_equals_comparing_all_lines(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(15, 30))) for _ in range(60)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "é"])
            text.append("".join(line))
        rows.append((i, "\n".join(text)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "word " * 5000), (904, "word " * 5000 + "."), (905, "aaaa " * 8)]
    docs = spark.createDataFrame([(*r, 7, "z") for r in rows], "doc_id long, text string, n_chars long, line string")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    got = got.collect()
    assert sorted((r.doc_id, r.text) for r in got if r.text is not None) == [r for r in expected(rows) if r[1] is not None]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(5, line), (5, line), (None, line + "!"), (6, "x\n" + line)], "doc_id long, text string")
    got = sorted(drop_repeated_lines(docs).collect(), key=str)
    assert [(r.doc_id, r.text) for r in got] == sorted([(5, ""), (5, ""), (None, line + "!"), (6, "x")], key=lambda r: f"Row(doc_id={r[0]}")
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_as_exact_repeats_only(spark):
    docs = spark.createDataFrame([(1, "Contents\n\n \nx"), (2, "Contents\n\n \nContent\ny")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "Contents\n\n \nx", 2: "\n \nContent\ny"}


def test_clashing_columns_and_a_line_of_a_million_characters(spark):
    line = "abcdefghij" * 100_000
    texts = [line, line[:600_000] + "X" + line[600_000:], line[:-1] + "Y", "kept\n" + line, line.replace("c", "d")]
    names = ["gone", "_id", "_key", "_text_key", "id", "first", "doc", "line"]
    rows = [(i, t, *range(8)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(5)] == [line, "", "", "kept", texts[4]]
    assert all(tuple(r)[2:] == tuple(range(8)) for r in got.values())


def shuffled_bytes(plan):
    """Bytes that the exchanges of a plan took in when it ran."""
    own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    children = plan.children()
    return own + sum(shuffled_bytes(children.apply(i)) for i in range(children.size()))


def test_looking_up_a_few_lines_does_not_shuffle_all_texts(spark):
    texts = {i: [f"{n} " * 100 + str(i) for n in range(5)] for i in range(2000)}
    docs = spark.createDataFrame([(i, i, "\n".join(t)) for i, t in texts.items()], "id long, _text_key long, text string")
    few = range(0, 2000, 100)
    wanted = spark.createDataFrame([((i, i, 3),) for i in few], "first struct<id: long, _text_key: long, at: int>")
    # Without broadcasts of its own choice Spark joins as it does on large tables; a fixed plan keeps its metrics.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = linededup._texts_at(docs, wanted)
        got = {r.first.id: r.text for r in found.collect()}
        size = shuffled_bytes(found._jdf.queryExecution().executedPlan())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {i: texts[i][3] for i in few}
    assert 0 < size < sum(len(line) for t in texts.values() for line in t) / 10


def test_a_full_bitmap_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(linededup, "BITMAP_CELLS", 64)
    rows = [(i, f"a line long enough to count, number {i:04d}\nanother one {i * 7919:09d} of its own") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect())
    assert got == expected(rows)
