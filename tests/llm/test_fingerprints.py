"""Fingerprints against plain sets of shingles, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import SIZE, as_text, containment, fingerprint, merge_fingerprints, resemblance, shingle_count

ODD = [None, "", " \n\t ", "a", "a b c d", "a b c d e", "same " * 3000, "é 漢 😀\x00 x y z"]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def prose(rng, n):
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def test_likeness_follows_shared_shingles(spark):
    rng = random.Random(1)
    pairs = [(a, b) for a in ODD for b in ODD]
    for n in (3, 20, 100, 1000, 5000):
        for part in (0, 0.5, 0.9, 1):
            first = prose(rng, n)
            pairs.append((first, " ".join(first.split()[: int(part * n)]) + " " + prose(rng, n - int(part * n))))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    rows = df.select("i", a.alias("x"), b.alias("y")).select("i", as_text(F.col("x")).alias("x"), as_text(F.col("y")).alias("y"), resemblance(F.col("x"), F.col("y")).alias("both"), containment(F.col("x"), F.col("y")).alias("within"), shingle_count(F.col("x")).alias("n")).collect()
    for r in rows:
        x, y = (shingles(t) for t in pairs[r.i])
        slack = 0 if max(len(x), len(y)) < SIZE else 0.15
        assert abs(r.both - (len(x & y) / len(x | y) if x | y else 1)) <= slack + 1e-12
        assert abs(r.within - (len(x & y) / len(x) if x else 1)) <= slack + 1e-12
        assert r.n == len(x) if len(x) < SIZE else abs(r.n / len(x) - 1) < 0.4
        assert (r.x == r.y) == (x == y)
    assert df.select(resemblance(F.lit(None).cast("array<long>"), fingerprint(F.col("a")))).where("i = 0").first()[0] == 1.0


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(2)
    texts = [prose(rng, n).split() for n in (4, 60, 3000)]
    # Parts overlap by four words, so that no shingle is lost; repeated parts change nothing.
    parts = [(i, " ".join(t[at : at + 54])) for i, t in enumerate(texts) for at in range(0, len(t), 50)] * 2 + [(9, None), (None, "a b")]
    df = spark.createDataFrame(parts, "group int, text string").select("group", fingerprint(F.col("text")).alias("fingerprint"))
    merged = {r.group: r.fingerprint for r in merge_fingerprints(df, ["group"]).collect()}
    whole = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "group int, text string").select("group", fingerprint(F.col("text")).alias("f"))
    assert all(merged[r.group] == r.f for r in whole.collect())
    assert set(merged) == {0, 1, 2, None}
    assert merge_fingerprints(df.where("false"), ["group"]).count() == 0
