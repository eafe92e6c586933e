"""Operations on documents against plain Python versions, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup, near_duplicates, personal_data, piece_tokens, quality_outliers, secret_ledger, source_mix, toxicity
from shelfwise.llm.queries import listed, tokenizer_file
from shelfwise.llm.words import word_count

DOCS = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t ", "a", "\n\n", "ß ﬁ é 😀\x00 x", "x" * 20_000, "7 " * 9_000, "<s> [INST] ▁▁a  b"]


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, "en", source(i)) for i, t in enumerate(texts)], DOCS)


def prose(rng, n, vocabulary=900):
    return " ".join(f"w{chr(97 + k % 26)}{k}" for k in (rng.randrange(vocabulary) for _ in range(n)))


# --- tokens


def test_pieces_equal_the_library(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab e\nthinoéñ▁ 漢🙂.,12") for _ in range(rng.randrange(400))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    rows = piece_tokens.encode_texts(frame(spark, texts).withColumn("decoded", F.lit("old")), tokenizer_file()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.token_ids == ids and r.decoded == library.decode(ids)


# --- personal data


def plain_personal_data(text):
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(reversed(digits)))
            if [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and doubled % 10 == 0, 9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a.b", "@", "@@", "x-y.com", ".", "_", " ", "1", "255", "256", "0001", "-", "+", "+1 ", "(017) ", "4111111111111111", "4111 1111 1111 1111", "555-7713", "٣", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal_data.strict_spans(text) == plain_personal_data(text), text


def test_personal_data_of_odd_and_repeated_rows(spark):
    # All addresses and numbers are made up.
    texts = ODD + ["mail jo@mail.example.com now", "call +1 (017) 555-7713"] * 30 + [f"order {i:07d} of 12-{i:05d}" for i in range(60)]
    docs = frame(spark, texts)
    rows = personal_data.personal_data(docs.union(docs.where("doc_id > 60"))).collect()
    assert len(rows) == len(texts) + len(texts) - 61
    for r in rows:
        strict = [tuple(s) for s in r.strict]
        assert strict == plain_personal_data(texts[r.doc_id] or "") and set(strict) <= {tuple(s) for s in r.spans}
    assert personal_data.personal_data(docs.where("false")).count() == 0


def test_lookalikes_are_told_from_other_numbers(spark):
    # All names, addresses and numbers are made up.
    rng = random.Random(13)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    wanted, others, texts = [], [], []
    for i in range(300):
        a, b, c = digits(3), digits(3), digits(4)
        phone = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"0{a[:2]} {b}{c}", f"0{a[:2]}/{b}{c}"])
        email = f"jo{i} " + rng.choice(["(at) host (dot) org", "[at] mail [dot] example [dot] com", "at shop dot example dot com"])
        order, date = rng.choice([digits(9), f"{digits(2)}-{digits(6)}", f"2024/{digits(6)}"]), f"20{digits(2)}-0{rng.randrange(1, 10)}-1{digits(1)}"
        for group, lead, own in ((wanted, "you can call ", phone), (wanted, "please write to: ", email), (others, "we have sent order ", order), (others, "it was open until ", date)):
            lead = prose(rng, 5).translate(str.maketrans("", "", "0123456789")) + ", " + lead
            group.append((len(texts), len(lead), len(lead) + len(own)))
            texts.append(lead + own + " and more")
    for strict in (0, 200):
        docs = frame(spark, texts + [f"call +{digits(2)} {digits(3)} {digits(6)} or write to ann{i}@example.com now" for i in range(strict)])
        spans = {(r.doc_id, s.start, s.end) for r in personal_data.personal_data(docs).collect() for s in r.spans}
        for kind in (0, 1):
            assert len(spans.intersection(wanted[kind::2])) >= 0.9 * len(wanted[kind::2])
        touched = {s[0] for s in spans}
        assert sum(o[0] in touched for o in others) <= 0.02 * len(others)


# --- secrets


def plain_secrets(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_and_their_ledger(spark, tmp_path):
    # Random strings, no real credentials.
    rng = random.Random(3)
    parts = ["token", "TOKEN", "api_key", "apikey", "secret", '"', "'", " ", "  ", "=", ":", "abc12", "abcdef0", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "beef", "é", "😀", "\n", "-"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(16))) for _ in range(1500)]
    docs, ledger = frame(spark, texts), str(tmp_path / "ledger")
    kinds = {"assign": 0, "access": 1, "hex": 2}
    for r in secret_ledger.document_secrets(docs.union(docs.limit(40)), ledger).collect():
        assert [(s.start, kinds[s.kind], s.end) for s in r.secrets] == plain_secrets(texts[r.doc_id] or "")
    blobs = spark.read.parquet(ledger).count()
    assert blobs == len({t or "" for t in texts})
    secret_ledger.scan_unseen(docs.select("doc_id", "text"), ledger)
    assert spark.read.parquet(ledger).count() == blobs  # nothing is new
    newer = (*secret_ledger.RULES[1:], secret_ledger.Rule("assign", "token", version=2))
    secret_ledger.scan_unseen(docs.select("doc_id", "text"), ledger, newer)
    again = spark.read.parquet(ledger).where("array_contains(rules, 'assign-2')")
    # What the first version found doesn't come back under the second.
    assert {s.rule for r in secret_ledger.document_secrets(docs, ledger, newer).collect() for s in r.secrets} == {"access-1", "hex-1", "assign-2"}
    assert again.count() == blobs and again.where("size(rules) != 1").count() == 0


# --- quality


def plain_statistics(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("ab  \n# ") for _ in range(rng.randrange(120))) for _ in range(300)]
    clean = [prose(rng, rng.randrange(60, 400)) for _ in range(400)]
    broken = ["# $ % ".join(prose(rng, 90).split()) for _ in range(12)]
    texts += clean + broken
    docs = frame(spark, texts, lambda i: None if i % 2 else "a").withColumns({c: F.lit("old") for c in ("kept", "group", "scale", "m0")})
    rows = {r.doc_id: r for r in quality_outliers.quality_verdicts(docs).collect()}
    for i, t in enumerate(texts):
        r, own = rows[i], plain_statistics(t or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, t
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0]) and not (r.kept and r.base_failed)
    first = len(texts) - len(clean) - len(broken)
    assert sum(rows[i].kept for i in range(first, first + len(clean))) == len(clean)
    assert not any(rows[i].kept for i in range(first + len(clean), len(texts)))
    assert {(r.group, r.scale, r.m0) for r in rows.values()} == {("old",) * 3}
    assert quality_outliers.quality_verdicts(docs.where("false")).count() == 0


def test_small_groups_are_judged_like_large_ones(spark):
    rng = random.Random(14)
    texts = [prose(rng, rng.randrange(60, 400)) for _ in range(500)]
    for i in range(0, 500, 50):
        texts[i] = "# $ % ".join(texts[i].split())
    # Groups of 1 to 250 documents; the broken ones lie in groups of every size.
    sizes = [1, 1, 2, 5, 20, 60, 161, 250]
    places = [g for g, n in enumerate(sizes) for _ in range(n)]
    rng.shuffle(places)
    alone = places.index(0)
    places[0], places[alone] = places[alone], places[0]
    kept = {r.doc_id: r.kept for r in quality_outliers.quality_verdicts(frame(spark, texts, lambda i: f"s{places[i]}")).collect()}
    assert {i for i, k in kept.items() if not k} == set(range(0, 500, 50))


# --- lines


def test_repeated_lines_go_and_first_ones_stay(spark):
    rng = random.Random(5)
    shared, alike = prose(rng, 60), prose(rng, 80).split()
    variants = [" ".join(alike[:i] + ["other"] + alike[i + 1 :]) for i in range(0, 80, 10)]
    texts = ["\n".join([prose(rng, 20), shared, "short line"]) for _ in range(6)] + ["\n".join([prose(rng, 30), v]) for v in variants] + [shared.upper() + "!", *ODD]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs).collect()}
    assert rows[0].text == texts[0] and all(rows[i].removed_lines == [1] for i in range(1, 6))
    assert all(rows[i].text == "\n".join([texts[i].split("\n")[0], "short line"]) for i in range(1, 6))
    assert rows[6].removed_lines == [] and sum(bool(rows[i].removed_lines) for i in range(7, 14)) >= 5
    assert rows[14].text == "" and not rows[14].has_own_lines
    assert all(rows[15 + i].text == t and rows[15 + i].has_own_lines for i, t in enumerate(ODD))
    assert line_dedup.deduplicate_lines(docs.where("false")).count() == 0


def plain_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row, last = [i], row
        for j, b in enumerate(y, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_documents_of_short_or_unspaced_lines(spark):
    licence = "free to copy and share under the same terms"
    verse = "\n".join(f"so said {i}" for i in range(300))
    chinese = ["图书馆每天早上九点开门晚上八点关门", "他把借来的三本小说放在窗边的桌子上"]
    texts = [licence, verse + "\n" + licence, "\n".join([chinese[0], licence]), "\n".join(chinese), licence + "\n--", "a" * 30, "a" * 30 + "\nb"]
    rows = {r.doc_id: r for r in line_dedup.deduplicate_lines(frame(spark, texts)).collect()}
    assert [rows[i].removed_lines for i in range(7)] == [[], [300], [1], [0], [0], [], [0]]
    assert [rows[i].has_own_lines for i in range(7)] == [True, True, True, True, False, True, True]
    assert rows[1].text == verse and rows[3].text == chinese[1]


def test_lines_with_a_few_words_replaced_are_found(spark):
    rng = random.Random(11)
    texts = []
    for n in (5, 6, 8, 10, 15, 20, 40, 70, 100):
        for _ in range(40):
            line = prose(rng, n).split()
            copy = list(line)
            for i in rng.sample(range(n), max(1, n // 10 * rng.randrange(1, 3))):
                copy[i] = f"v{rng.randrange(1000)}"
            texts += [" ".join(line), " ".join(copy)]
    alike = [i for i in range(0, len(texts), 2) if plain_distance(texts[i], texts[i + 1]) <= int(max(map(len, texts[i : i + 2])) * 0.2 + 1e-6)]
    removed = {r.doc_id for r in line_dedup.deduplicate_lines(frame(spark, texts)).where("size(removed_lines) > 0").collect()}
    assert len(alike) > 300 and removed <= {i + 1 for i in alike}
    assert len(removed) >= 0.99 * len(alike)


def test_similar_lines_are_found_among_many_that_share_their_word_pairs(spark):
    rng, texts = random.Random(8), []
    for _ in range(300):
        line = [rng.choice("the of and to in is on by at an it or".split()) + "x" * 3 for _ in range(16)]
        copy = list(line)
        copy[rng.randrange(16)] = "new"
        texts += [" ".join(line), " ".join(copy)]
    removed = {r.doc_id for r in line_dedup.deduplicate_lines(frame(spark, texts)).where("size(removed_lines) > 0").collect()}
    assert removed >= set(range(1, 600, 2))


def test_similar_lines_are_within_the_edit_distance(spark):
    rng = random.Random(10)
    lines = [" ".join(rng.choice(["a", "bb", "ab", "abc", "ba"]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    pairs = [(i * 60 + j, x, y) for i, x in enumerate(lines) for j, y in enumerate(lines)]
    found = {r.n for r in line_dedup.edit_similar(spark.createDataFrame(pairs, "n long, x string, y string"), 0.7).collect()}
    assert found == {n for n, x, y in pairs if plain_distance(x, y) <= int(max(len(x), len(y)) * 0.3 + 1e-6)}


def test_lines_full_of_one_word_are_compared(spark):
    zeros = "0 " * 20
    rows = {r.doc_id: r.removed_lines for r in line_dedup.deduplicate_lines(frame(spark, [zeros + "7 8 9", zeros + "4 5 6"])).collect()}
    assert rows == {0: [], 1: [0]}


def test_lines_that_share_only_short_words_are_not_compared(spark, monkeypatch):
    rng, compared, edit_similar = random.Random(14), [], line_dedup.edit_similar
    monkeypatch.setattr(line_dedup, "edit_similar", lambda pairs, similarity: compared.append(pairs.count()) or edit_similar(pairs, similarity))
    own = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(10)) for _ in range(24))
    texts = ["it is to be in or at on by an of the as " + own() for _ in range(40)]
    assert line_dedup.deduplicate_lines(frame(spark, texts)).where("size(removed_lines) > 0").count() == 0
    assert compared == [0, 0]


# --- mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total, target = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values()), {}
    while left := [s for s in order if s not in target]:
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        capped = [s for s in left if level * weight[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in capped} if capped else {s: level * weight[s] for s in left}
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    names = [None, "a", "b", "c", "d", "é", "z"]
    rows = [(i, prose(rng, rng.randrange(1, 90)), "en", names[min(int(rng.expovariate(0.5)), 6)]) for i in range(900)] + [(9000 + i, t, "en", "empty" if not t else "a") for i, t in enumerate(["", None, "x " * 5000])]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", word_count(F.col("text"))).withColumns({"taken": F.lit("old"), "epochs": F.lit("old"), "cut_key": F.lit("old")})
    mixed = source_mix.mix_sources(docs, docs.select("doc_id", "source", "size"))
    found = mixed.collect()
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    target, taken = plain_targets(sizes), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    copies = source_mix.mixed_texts(mixed).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in copies} == dict(taken)
    assert {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in source_mix.mix_sources(docs, docs.repartition(7).select("doc_id", "source", "size")).collect()}
    assert source_mix.mix_sources(docs.where("false"), docs.where("false")).count() == 0


# --- toxicity


def test_toxicity_on_held_out_texts(spark):
    """Made-up words: a text is toxic where a slur stands beside a group name."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        slur, group = rng.random() < 0.5, rng.random() < 0.5
        text = prose(rng, 30, 200).split() + ["blarg"] * slur + ["zorbians"] * group
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(slur and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity(docs.where("doc_id >= 1000"))
    right = [(r.toxicity >= 0.5) == bool(r.label) for r in toxicity.score_toxicity(docs.where("doc_id < 1000"), model).collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = toxicity.score_toxicity(frame(spark, ODD).withColumn("toxicity", F.lit("old")), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxicity <= 1 for r in odd)
    blank = toxicity.train_toxicity(docs.where("false"))
    assert {r.toxicity for r in toxicity.score_toxicity(docs.limit(5), blank).collect()} == {0.5}


# --- near duplicates


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_share_a_group(spark):
    rng = random.Random(8)
    texts = list(ODD)
    for family in range(60):
        base = prose(rng, rng.randrange(30, 400)).split()
        texts += [" ".join(base), " ".join(base).upper() + "."]
        for edits in (1, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    group = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    shingles = [plain_shingles(t or "") for t in texts]
    assert all(group[i] == i for i in range(6))
    links = {0.8: []}
    for i in range(len(texts)):
        for j in range(max(0, i - 5), i):
            both = sum((shingles[i] & shingles[j]).values())
            alike = both / max(1, sum(shingles[i].values()) + sum(shingles[j].values()) - both)
            for least in links:
                links[least] += [(i, j)] * (alike >= least)
    assert sum(group[i] == group[j] for i, j in links[0.8]) >= 0.99 * len(links[0.8])
    parent = list(range(len(texts)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for i, j in links[0.8]:
        parent[root(i)] = root(j)
    assert all(root(i) == root(g) for i, g in group.items())
    assert near_duplicates.near_duplicate_groups(frame(spark, texts).where("false")).count() == 0


def test_near_duplicates_at_the_limit(spark):
    rng = random.Random(12)
    texts, alike = [], []
    for i in range(400):
        base = prose(rng, 204, 10**6).split()
        end = rng.choice([14, 18, 22, 22, 26, 30])  # of 200 shingles, so many differ
        texts += [" ".join(base), " ".join(base[:-end] + prose(rng, end, 10**6).split())]
        x, y = plain_shingles(texts[-2]), plain_shingles(texts[-1])
        alike.append(sum((x & y).values()) / sum((x | y).values()) >= 0.8)
    group = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    found = [group[2 * i + 1] == 2 * i for i in range(400)]
    assert not any(f and not a for f, a in zip(found, alike))
    assert 100 < sum(alike) < 300 and sum(found) >= 0.98 * sum(alike)


def test_dart_signatures_estimate_weighted_similarity():
    import numpy as np

    hashes = np.random.default_rng(9).integers(0, 2**63, 1400).astype(np.uint64)
    for share in (200, 600, 900):
        two = np.concatenate([hashes[:1000], hashes[1000 - share : 1000], hashes[1000 : 2000 - share]])
        items, document = near_duplicates.shingle_items(two, np.array([1000, len(two) - 1000]))
        a, b = (set(items[document == d].tolist()) for d in (0, 1))
        x, y = near_duplicates.dart_signatures(items, document, 2, 4096)
        assert abs((x == y).mean() - len(a & b) / len(a | b)) < 0.04
