import os
import random

import numpy as np
from tokenizers import Tokenizer

from docketlake.llm import packing as P


def test_plan_gives_every_piece_a_place_without_overlap():
    rng = random.Random(7)
    lengths = {n: rng.randrange(1, 60) for n in rng.sample(range(1, 101), 50)}
    runs = sorted(P.plan_sequences(lengths, 100))
    used: dict[int, list] = {}
    for (length, rank, first, offset), after in zip(runs, [*runs[1:], (0, 0, 0, 0)], strict=True):
        end = after[1] if after[0] == length else lengths[length]
        for i in range(end - rank):
            used.setdefault(first + i, []).append((offset, offset + length))
    tokens = sum(n * c for n, c in lengths.items())
    assert sum(b - a for s in used.values() for a, b in s) == tokens
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    rooms: list[int] = []  # the same by one document at a time
    for n in sorted(lengths, reverse=True):
        for _ in range(lengths[n]):
            fitting = [r for r in rooms if r >= n]
            rooms.remove(min(fitting)) if fitting else fitting.append(100)
            rooms.append(min(fitting) - n)
    assert len(used) == len(rooms)


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", None, "Some words, it's 42.\n\n  Über-straße ", "x <|endoftext|> y", "long text " * 300, "a", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, body string").selectExpr("*", "1 AS length", "2 AS piece")
    ranks = P.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pieces = P.token_pieces(spark, df, "id", "body", ranks, P.read_special(f"{folder}/byte_bpe_50k.json"), end=2, longest=64).cache()
    placed = P.place(spark, pieces, ["id", "piece"], 64).collect()
    coder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((r for r in placed if r.id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:]) and len(own) == -(-len(ids) // 64)
    spans = sorted((r.sequence_id, r.offset, r.offset + r.length) for r in placed)
    for a, b in zip([(-1, 0, 0), *spans], spans, strict=False):
        assert b[1] == (a[2] if a[0] == b[0] else 0) and b[2] <= 64
    assert P.place(spark, pieces.limit(0), ["id", "piece"], 64).count() == 0
