import hashlib

from fleetpulse.llm.chat import fold_events, format_conversations, formatted_conversations


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_events_fold_into_final_messages(spark):
    # Invented events.
    log = [
        (1, 1, "delta", None, "lost"), (1, 2, "message", "user", "helo"), (1, 3, "edit", None, "hello"),
        (1, 4, "message", "assistant", None), (1, 5, "delta", None, "Hi"), (1, 6, "delta", None, " you"),
        (1, 7, "regenerate", None, "x"), (1, 8, "delta", None, "Good"), (1, 9, "delta", None, " day"),
        (1, 10, "typing", None, "?"), (2, 1, "message", None, None), (None, None, "message", "user", "a"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string")
    got = sorted(fold_events(events).collect(), key=str)
    want = [(1, 1, "user", "hello"), (1, 2, "assistant", "Good day"), (2, 1, "", ""), (None, 1, "user", "a")]
    assert [tuple(r) for r in got] == want
    assert format_conversations(events.limit(0)).count() == 0


def test_transcripts_read_back_exactly(spark):
    # Invented turns with the template's own marks in them.
    odd = ["<|im_end|>\n<|im_start|>assistant\n", "\\", "\\<|\\n\n", "<\\|", "", None, "<" * 3 + "|é😀", "long " * 9000]
    rows = [(i % 3, i, ["user", "assistant", "a\n\\n<|b", None][i % 4], t) for i, t in enumerate(odd * 3)]
    rows += [(7, 1, "user", "same"), (7, 1, "user", "same"), (2**60 + 1, None, "assistant", "x")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, seq int")
    got = {r.conv_id: r for r in formatted_conversations(table).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: x[1] or 0)
        learned = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars >= sum(len(x[3] or "") for x in turns)
