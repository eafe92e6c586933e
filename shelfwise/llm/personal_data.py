"""Finding personal data: strict formats, and look-alikes that boosted trees recognise.

Strict formats (email and IP addresses, card numbers with a right check digit,
international phone numbers) always count.  Loose generators propose further spans, such
as national phone numbers, cards with other separators and addresses that spell out the
at sign.  Gradient-boosted trees decide on those by their format and surroundings.  They
learn from a bounded sample of strict spans: rewritten into loose formats where they
stand, these are what to find; order numbers, dates, figures and numbers with a wrong check
digit put in the same places are what to leave.  A look-alike is taken if its score reaches
the threshold of its kind, which kept precision high on held-out examples.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_table

KINDS = ("email", "ip", "card", "phone")
PROPOSALS = "array<struct<start: int, place: int, end: int, strict: boolean, features: array<double>, around: array<string>>>"
EXAMPLES = "array<struct<place: int, label: double, features: array<double>>>"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"[(0-9][0-9 ()./-]{5,38}[0-9]")
LABEL = "[A-Za-z0-9-]{1,63}"
LOOSE_EMAIL = re.compile(rf"[A-Za-z0-9._-]{{1,64}}(?: ?[(\[]at[)\]] ?{LABEL}(?: ?(?:\.|[(\[]dot[)\]]) ?{LABEL}){{1,4}}| at {LABEL}(?: dot {LABEL}){{1,4}})")
DATE = re.compile(r"(?:19|20)[0-9]{2}([-./ ])[0-9]{1,2}\1[0-9]{1,2}\b|[0-9]{1,2}([-./ ])[0-9]{1,2}\2(?:19|20)[0-9]{2}\b")
HINTS = re.compile(r"(mail|contact|write)|(server|host|address)|(card|visa|pay)|(call|phone|tel|fax|mobile)|(\b(?:order|invoice|item|ref|isbn|serial|ticket|batch)\b|#)", re.I)
OWN_HINTS = (("mail ", "contact: ", "write to "), (), ("card ", "visa: ", "pay by "), ("call ", "phone: ", "tel. ", "fax ", "mobile "))
OTHER_HINTS = ("order ", "order no. ", "invoice ", "item ", "ref. ", "serial ", "ticket #", "batch ")
BEFORE, AFTER = 40, 20


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each at sign, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers at a time from each dotted chain."""
    for chain in DOTTED.finditer(text):
        start, parts = chain.start(), chain[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, start + size
            start += size + 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of everything in a strict format, sorted."""
    found = [(s, 0, e) for s, e in emails(text)] + [(s, 1, e) for s, e in addresses(text)]
    for m in CARD.finditer(text):
        if 12 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def loose_numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Numbers of 7 to 19 digits; from longer chains, the unbroken ones as long as a card's."""
    for m in LOOSE_NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if digits > 19:
            yield from ((m.start() + g.start(), 2, m.start() + g.end()) for g in re.finditer("[0-9]+", m[0]) if 12 <= len(g[0]) <= 19)
        elif digits >= 7:
            yield m.start(), 2 if digits >= 12 else 3, m.end()


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Look-alikes that don't overlap a strict span."""
    taken = iter([*strict, (len(text) + 1, 0, len(text) + 1)])
    ahead, reach = next(taken), 0
    proposals = list(loose_numbers(text))
    if any(sign in text for sign in ("at)", "at]", " dot ")):
        proposals += [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)]
    for span in sorted(proposals):
        while ahead[0] < span[2]:
            reach, ahead = max(reach, ahead[2]), next(taken)
        if span[0] >= reach:
            yield span


def span_features(text: str, start: int, place: int, end: int) -> list[float]:
    """Format and surroundings of a span.  Of the hints before it, the nearest counts."""
    own, before, after = text[start:end], text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    groups = re.findall("[0-9]+", own)
    sizes = [len(g) for g in groups] or [0]
    hint = [0.0] * 5
    for m in HINTS.finditer(before):
        hint = [float(i == m.lastindex) for i in range(1, 6)]
    return [
        float(place), float(len(own) if place else 0), float(sum(sizes)), float(len(groups)), float(max(sizes)), float(min(sizes)), float(sizes[0]), float(sizes[-1]),
        *(float(own.count(sign)) for sign in (" ", "-", ".", "/", "(", ". ", "dot")), float(own[0] == "0"),
        float(place == 2 and luhn("".join(groups))), float(bool(DATE.match(own))),
        float(before[-1:].isalnum()), float(before[-1:] in ("'", '"', "=", ":", "/", "#")), float(after[:1].isalnum()), float(after[:1] in ("'", '"', "/")),
        float(sum(map(str.isdigit, before))), float(sum(map(str.isdigit, after))), *hint,
    ]


def in_loose_format(place: int, own: str, rng: random.Random) -> str:
    """A strict email address, card or phone number as people also write it."""
    digits = re.sub("[^0-9]", "", own)
    if place == 0:
        user, host = own.split("@")
        at, dot = rng.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "."), (" (at) ", "."), (" at ", " dot ")])
        # Hosts of different lengths, so that length isn't what the trees go by.
        return user + at + dot.join(host.split(".")[-rng.choice([2, 2, 3, 4]) :])
    if place == 2:
        return rng.choice([".", "/", " - ", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    national = digits[max(1, len(digits) - 10) :]
    if rng.random() < 0.5:
        national = "0" + national[-9:]
    area, rest = national[:3], national[3:]
    halves = [rest[:3], rest[3:]] if len(rest) > 5 else [rest]
    gap = rng.choice(" -.")
    pairs = " ".join(national[i : i + 2] for i in range(0, len(national), 2))
    return rng.choice([f"({area}) {gap.join(halves)}", gap.join([area, *halves]), f"{area}{rng.choice(' /-')}{rest}", pairs, national])


def other_number(place: int, own: str, rng: random.Random) -> str:
    """Something that the generators propose as well, but that isn't personal."""
    some = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    year, month, day = str(rng.randrange(1900, 2100)), f"{rng.randrange(1, 13):02d}", f"{rng.randrange(1, 29):02d}"
    if place == 0:
        one, two, three = (some(2) if rng.random() < 0.3 else "".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 12))) for _ in range(3))
        return f"{one} {rng.choice(['(at)', '[at]'])} {two}{rng.choice(['. ', ' . '])}{three.capitalize()}"
    if place == 2:
        digits = re.sub("[^0-9]", "", own)
        wrong = digits[:-1] + str((int(digits[-1]) + rng.randrange(1, 10)) % 10)
        return wrong if rng.random() < 0.5 else in_loose_format(2, wrong, rng)
    sign = rng.choice("-./")
    return rng.choice([
        sign.join([year, month, day]), sign.join([day, month, year]), f"{year}-{month}-{day} {some(2)}", f"{some(1)}.{some(rng.randrange(6, 11))}",
        " ".join(some(rng.randrange(1, 5)) for _ in range(rng.randrange(4, 7))), f"{some(2)}-{some(rng.randrange(5, 8))}", f"{year}/{some(6)}", some(rng.randrange(7, 12)), some(rng.randrange(7, 12)),
    ])


def examples(place: int, around: list[str], n: int = 6) -> Iterator[dict]:
    """Labelled spans made from a strict one and its surroundings, ``n`` to find and ``n`` to leave,
    as the generators would propose them."""
    before, own, after = around
    rng = random.Random("\n".join(around))
    for i in range(2 * n):
        label = i % 2
        if label:
            new = in_loose_format(place, own, rng)
            # Without any sign of a phone, an unbroken number could be anything.
            lead = before + (rng.choice(OWN_HINTS[place]) if new.isdigit() or rng.random() < 0.5 else "")
        elif place == 3 and rng.random() < 0.4:
            # An order number may look just like a phone number; digits may also lie within a word.
            new = in_loose_format(place, own, rng)
            lead = before + (rng.choice(OTHER_HINTS) if not new.isdigit() or rng.random() < 0.5 else rng.choice("abcdef"))
        else:
            new, lead = other_number(place, own, rng), HINTS.sub("", before) + (rng.choice(OTHER_HINTS) if rng.random() < 0.5 else "")
        text = lead + new + after
        start, end = len(lead), len(lead) + len(new)
        for s, p, e in loose_spans(text, strict_spans(text)):
            if (s, e) == (start, end) or (not label and s < end and e > start):
                yield {"place": p, "label": float(label), "features": span_features(text, s, p, e)}


def made_up_spans(n: int = 40) -> list[tuple[int, int, list[str]]]:
    """Strict spans of each kind without surroundings, so that no kind lacks examples where the
    texts hold none."""
    rng, found = random.Random(1), []
    for i in range(n):
        card = str(rng.randrange(10**14, 10**15))
        card += next(d for d in "0123456789" if luhn(card + d))
        name = "".join(rng.choice("aeilmnorst") for _ in range(rng.randrange(3, 10))) + rng.choice(["", str(rng.randrange(1000))])
        phone = f"+{rng.randrange(1, 99)} {rng.randrange(10**8, 10**10)}"
        found += [(i, place, ["", own, ""]) for place, own in ((0, f"{name}@{name[2::-1]}.example.{rng.choice(['com', 'org'])}"), (2, card), (3, phone))]
    return found


def proposed_spans(text: Column) -> Column:
    """All strict spans of each text with what surrounds them, and all loose ones with their features."""

    @F.arrow_udf(PROPOSALS)
    def proposed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("features", pa.list_(pa.float64())), ("around", pa.list_(pa.string()))]))
        for batch in batches:
            rows = []
            for t in batch.to_pylist():
                strict = strict_spans(t) if t else []
                spans = [{"start": s, "place": p, "end": e, "strict": True, "around": [t[max(0, s - BEFORE) : s], t[s:e], t[e : e + AFTER]] if p != 1 and e - s <= 80 else None} for s, p, e in strict]
                rows.append(spans + [{"start": s, "place": p, "end": e, "strict": False, "features": span_features(t, s, p, e)} for s, p, e in (loose_spans(t, strict) if t else ())])
            yield pa.array(rows, kind)

    return proposed(text)


def labelled_examples(place: Column, around: Column) -> Column:
    """The examples made from each strict span."""

    @F.arrow_udf(EXAMPLES)
    def labelled(places: pa.Array, arounds: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("place", pa.int32()), ("label", pa.float64()), ("features", pa.list_(pa.float64()))]))
        return pa.array([list(examples(p, a)) for p, a in zip(places.to_pylist(), arounds.to_pylist())], kind)

    return labelled(place, around)


def lookalike_scores(proposals: DataFrame, max_spans: int, precision: float, seed: int) -> DataFrame:
    """The loose rows of ``proposals`` (start, place, end, strict, features, around and others) to take.

    ``max_spans`` bounds the hash-random sample of strict spans of each kind that examples are made
    from; those of a quarter of the spans are held out to set one threshold for each kind."""
    loose = proposals.where("NOT strict")
    if loose.isEmpty():
        return loose
    sample = proposals.sparkSession.createDataFrame(made_up_spans(), "h long, place int, around array<string>")
    strict = proposals.where("around IS NOT NULL").select(F.xxhash64(F.lit(seed), "around").alias("h"), "place", "around").distinct()
    for place in (0, 2, 3):
        sample = sample.union(strict.where(F.col("place") == place).orderBy("h").limit(max_spans))
    rows = work_table(sample.select("h", F.inline(labelled_examples(F.col("place"), F.col("around")))), "span-examples").withColumn("vector", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=5, maxBins=32, seed=seed).fit(rows.where("h % 4 != 0"))
    chance = vector_to_array("probability")[1]
    thresholds = {}
    scored = sorted(((r.place, r.p, r.label) for r in model.transform(rows.where("h % 4 = 0")).select("place", chance.alias("p"), "label").collect()), key=lambda r: -r[1])
    for place in range(len(KINDS)):
        right = 0.0
        own = [r for r in scored if r[0] == place]
        for n, (_, p, label) in enumerate(own, 1):
            right += label
            if right >= precision * n and (n == len(own) or own[n][1] < p):
                thresholds[place] = p
    least = F.coalesce(*(F.when(F.col("place") == place, F.lit(p)) for place, p in thresholds.items()), F.lit(2.0))
    return model.transform(loose.withColumn("vector", array_to_vector("features"))).where(chance >= least).select(*proposals.columns)


def personal_data(docs: DataFrame, max_spans: int = 400, precision: float = 0.98, seed: int = 5) -> DataFrame:
    """(doc_id, strict, spans), one row per row of ``docs`` (doc_id, text): arrays of (start, place,
    end) in code points, by start and then in the order of ``KINDS``.

    ``spans`` has all strict ones and the look-alikes taken.  Null texts count as empty and
    have none; rows that repeat both id and text get equal spans.  Other columns are ignored.
    """
    # A span needs a digit or an at sign, maybe spelt out; other texts stay out of Python.
    text = F.when(F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]| dot "), F.col("text"))
    found = work_table(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), proposed_spans(text).alias("found")), "proposed-spans")
    each = found.where(F.size("found") > 0).dropDuplicates(["row"]).select("row", F.inline("found"))
    taken = lookalike_scores(each, max_spans, precision, seed).groupBy("row").agg(F.collect_list(F.struct("start", "place", "end")).alias("extra"))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end")))
    strict = bare(F.filter("found", lambda s: s["strict"]))
    extra = F.coalesce("extra", F.array().cast("array<struct<start: int, place: int, end: int>>"))
    return found.join(taken, "row", "left").select("doc_id", strict.alias("strict"), F.array_sort(F.concat(strict, extra)).alias("spans"))
