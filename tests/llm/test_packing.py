import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fleetpulse.llm.packing import pack, pack_documents


def test_pieces_and_places(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(2)
    vocabulary = ["the", "thereof", "Ünder", "a.\nB", "", " ", "x\x1c", "<|endoftext|>", "it's", "12,5"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 400, 3000]))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "x"), (102, "x"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int")
    got = pack_documents(docs, folder).collect()
    ids = {}
    for doc_id, text in rows:
        ids[doc_id] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    pieces = {}
    for r in got:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert len(pieces.pop(102)) == 2
    for doc_id, parts in pieces.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert [p[1] for p in parts] == [sum(q[2] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[2] for p in parts) == len(ids[doc_id])
        assert all(p[2] == 1024 for p in parts[1:]) and parts[0][2] <= 1024
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 1024 + 1
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_texts_without_id_are_spread_over_groups(spark):
    rows = [(None, 0, 0, 100, crc) for crc in range(200)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = pack(pieces, 1024, group_pieces=20).collect()
    assert sorted(r.ids_crc32 for r in got) == list(range(200))
    assert len({r.sequence_id >> 32 for r in got}) == 10
