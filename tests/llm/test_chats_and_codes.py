"""Chat windows and code search against plain Python versions, on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import chat_windows, hamming_search
from shelfwise.llm.queries import formatted_chats

CHATS = "conv_id long, turn int, role string, text string"


def conversations():
    """Random turns, some made of control strings."""
    rng = random.Random(1)
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 12)
        for turn, role in enumerate(roles):
            text = "".join(rng.choice(["a ", "bc ", "\n", "\\", "<|im_end|>", "<|im_end|>\n", "<|im_start|>", "<\\|im_end|>", "</s>", "[INST]", "[\\\\/INST]", "<", "é", "😀"]) for _ in range(rng.choice([0, 5, 40, 900])))
            rows.append((conv, turn, role, text))
    return rows + [(99, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)] + [(100, None, None, None), (100, 1, "assistant", None), (100, 1, "assistant", "twice"), (100, 1, "assistant", "twice")]


def test_windows_hold_every_turn_once_and_mask_repeats(spark):
    rows = conversations()
    df = spark.createDataFrame(rows, CHATS).withColumn("begin", F.lit("old"))
    windows = chat_windows.chat_windows(df, budget=300, history=60).withColumn("turns", chat_windows.read_turns(F.col("text"))).orderBy("conv_id", "begin").collect()
    turns, learnt = {}, {}
    for w in windows:
        assert w.text.count("<|im_start|>") == len(w.turns) == w.text.count("<|im_end|>")
        size = sum(len(t.text.split()) + 4 for t in w.turns)
        system = sum(len(t.text.split()) + 4 for t in w.turns if t.role == "system")
        assert size <= 300 or len(w.turns) - w.repeated == 1 or system > 150
        turns.setdefault(w.conv_id, []).extend((t.role, t.text) for t in w.turns[w.repeated :])
        learnt.setdefault(w.conv_id, []).extend(w.text[s.start : s.end] for s in w.loss)
    order = lambda r: (r[1] is not None, r[1], r[2] or "", r[3] is not None, r[3] or "")
    for conv in turns:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=order)]
        assert turns[conv] == own
        assert len(learnt[conv]) == sum(role == "assistant" for role, _ in own) if conv in learnt else True
    assert any(w.repeated > 1 for w in windows)
    assert chat_windows.chat_windows(df.where("false")).count() == 0


def test_digests_read_back_from_windows(spark):
    import hashlib

    rows = conversations()
    for r in formatted_chats(spark.createDataFrame(rows, CHATS)).where("conv_id < 100").collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: x[1])
        loss = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 30)
    codes = [int(c) ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 63, rng.integers(1, 12)))) for c in rng.choice(centres, 5000)] + [int(centres[0])] * 400
    rows = [(i, c if i % 2 else -c) for i, c in enumerate(codes)]
    df = spark.createDataFrame([*rows, (None, 1), (10**6, None)], "id long, code long")
    found = {}
    for r in hamming_search.nearest_codes(df, df.where("id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    table = np.array([c for _, c in rows]).view(np.uint64)
    for q, c in rows[::50]:
        distance = np.bitwise_count(table ^ table[q])
        want = [(int(distance[i]), int(i)) for i in np.lexsort((np.arange(len(rows)), distance)) if i != q][:10]
        assert [x[1:] for x in sorted(found[q])] == want
    assert hamming_search.nearest_codes(df.where("false"), df).count() == 0
    assert hamming_search.nearest_codes(df.limit(3), df.limit(3)).count() == 6


def test_sign_codes(spark):
    rows = [(None,), ([],), ([1.0, -1.0, float("nan"), 0.5],), ([1.0] * 64,)]
    assert [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(hamming_search.sign_code(F.col("v"))).collect()] == [None, 0, 9, -1]
