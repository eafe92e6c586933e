"""Removing repeated and nearly repeated lines across documents.

Lines are compared by their words, runs of letters and digits in lower case, and those with
equal words are folded.  Every distinct line is sketched by the smallest hashes of its pairs of
neighbouring words, where pairs of longer words count as smaller since they are rarer, and filed
under every two of these hashes that are close in order.  Lines whose edit similarity is high
share many pairs of words, so they nearly always meet in a bucket, while unlike lines seldom
share two hashes.  First every line is compared with the leader of each of its buckets, which
connects families of variants by links in proportion to their size.  Then all other lines that
share a bucket are compared, unless links connect them already.  A link counts when the edit
similarity of the words is high enough.  Of each connected group the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.graph import star_components
from shelfwise.session import discard, work_table

LEAST_WORDS = 5
LEAST_LENGTH = 20
# Code points first: they rule out most letters at once.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
LETTERS = r"a-z0-9\p{L}\p{N}\n"
SKETCH = 12
CLOSE = 2  # how far apart in order two hashes are that a line is filed under
FEW = 7  # lines with no more hashes than this are filed under every two
LEAST_COMMON = 0.15  # of the longer line's word pairs; a fifth of the words replaced leaves 0.6 or more


def plain_words(text: Column) -> Column:
    """The words of each line in lower case, one space before or after each."""
    # Single spaces between words stay as they are, which saves most replacements.
    return F.regexp_replace(F.lower(text), f"[^{LETTERS}](?:[^{LETTERS}]+|(?<! ))", " ")


def is_long(line: Column, least_words: int, least_length: int) -> Column:
    """Whether a line has enough words or characters to be compared.  Characters of scripts that
    don't space words say more, so half as many are enough."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (F.length(line) >= least_length) | (spaces + 1 >= least_words) | line.rlike(f"(?:{UNSPACED} ?){{{max(1, least_length // 2)}}}")


def row_key() -> Column:
    """Stands for a document; rows that repeat both id and text share it."""
    return F.xxhash64("doc_id", "text")


def units(line: Column) -> Column:
    """The words of a line; each character is one in scripts that don't space words."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(UNSPACED)
    return F.when(unspaced, F.array_remove(F.split(F.regexp_replace(line, f"({UNSPACED})", " $1 "), " +"), "")).otherwise(F.split(line, " "))


def word_pairs(codes: Column) -> Column:
    """The different hashes of neighbouring words, smaller for longer ones; that of the word itself, if there is only one."""
    length = lambda c: F.coalesce(c, F.lit(0)).bitwiseAND(F.lit(15))
    pair = lambda a, b: F.call_function("shiftrightunsigned", F.xxhash64(a, b), F.call_function("shiftright", length(a) + length(b), F.lit(1)))
    return F.array_distinct(F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(1))), F.slice(codes, F.lit(2), F.size(codes)), pair))


def with_pairs(line: Column, body) -> Column:
    """``body`` of the hashes of a line's neighbouring words and the number of its words."""
    # The last four bits of a word's code are its length.
    code = lambda w: F.hash(w).bitwiseAND(F.lit(-16)).bitwiseOR(F.least(F.length(w), F.lit(15)))
    return let(F.transform(units(line), code), lambda c: let(word_pairs(c), lambda p: body(p, F.size(c))))


def sketch(line: Column) -> Column:
    """``keys``, the smallest hashes of neighbouring words, and ``alone``: whether a similar line may
    share a single one, as there are hardly any."""
    return with_pairs(line, lambda p, n: F.struct(F.slice(F.sort_array(p), 1, SKETCH).alias("keys"), ((F.size(p) <= 3) | (2 * F.size(p) <= n)).alias("alone")))


def bucket_keys(keys: Column, alone: Column) -> Column:
    """What a line is filed under; some are null."""
    two = lambda apart: F.zip_with(keys, F.slice(keys, apart + 1, SKETCH), lambda a, b: F.xxhash64(a, b))
    none = F.array().cast("array<bigint>")
    return F.concat(
        *[two(n) for n in range(1, CLOSE + 1)],
        F.when(F.size(keys) <= FEW, F.concat(*[two(n) for n in range(CLOSE + 1, FEW)])).otherwise(none),
        F.when(alone, keys).otherwise(none),
    )


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def same_start(a: Column, b: Column) -> Column:
    """How many words both begin with."""
    return let(F.array_position(F.zip_with(a, b, lambda v, w: v.eqNullSafe(w)), False), lambda at: F.when(at > 0, at - 1).otherwise(F.size(a)).cast("int"))


def edit_similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Those pairs where the edit distance of x and y is within 1 - similarity of the longer one's length.

    Words that both begin or end with don't change the distance, so only what is between
    them is compared.  Editing whole words is one way to edit; where that is cheap enough, the
    exact distance isn't needed."""
    limit = F.expr(f"cast(greatest(length(x), length(y)) * {1 - similarity} + 1e-6 as int)")
    turned = lambda words, skip: F.reverse(F.slice(words, skip + 1, F.size(words)))
    text = lambda words: F.array_join(F.transform(words, lambda w: F.concat(F.lit(" "), w)), "")
    both = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    size = lambda w: F.coalesce(F.length(w) + 1, F.lit(0))
    replaced = lambda x, y: F.aggregate(F.zip_with(x, y, lambda v, w: F.when(v.eqNullSafe(w), 0).otherwise(F.coalesce(F.levenshtein(v, w), F.greatest(size(v), size(w))))), F.lit(0), lambda a, b: a + b)
    # One character stands for each word, outside the range that UTF-16 uses in pairs.
    code = lambda w: F.lpad(F.hex(F.pmod(F.hash(w), F.lit(0xD000)) + 0x100), 4, "0")
    coded = lambda words: F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")
    longest = lambda x, y: F.array_max(F.transform(F.concat(F.coalesce(x, F.array()), F.coalesce(y, F.array())), lambda w: F.length(w))) + 1
    by_word = lambda x, y: F.call_function("levenshtein", coded(x), coded(y), F.floor(limit / longest(x, y)).cast("int")) >= 0
    close = lambda x, y: (replaced(x, y) <= limit) | F.coalesce(by_word(x, y), F.lit(False)) | (F.call_function("levenshtein", text(x), text(y), limit) >= 0)
    similar = let(both(F.split("x", " "), F.split("y", " ")), lambda p: let(
        let(same_start(p["x"], p["y"]), lambda head: both(turned(p["x"], head), turned(p["y"], head))),
        lambda q: let(same_start(q["x"], q["y"]), lambda tail: let(both(turned(q["x"], tail), turned(q["y"], tail)), lambda r: close(r["x"], r["y"]))),
    ))
    return pairs.where((F.abs(F.length("x") - F.length("y")) <= limit) & similar)


def line_texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """(line, content, pairs): the words of the lines that stand first at ``places`` (line, row,
    number), and the hashes of neighbouring ones if there are many, with few repeats."""
    every = docs.select(row_key().alias("row"), F.posexplode(F.split("text", "\n")).alias("number", "content"))
    found = every.join(places, ["row", "number"]).select("line", F.trim(plain_words(F.col("content"))).alias("content")).dropDuplicates(["line"])
    return found.withColumn("pairs", with_pairs(F.col("content"), lambda p, n: F.when((F.size(p) > SKETCH) & (2 * F.size(p) > n), p)))


def similar_lines(distinct: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar ``distinct`` lines (line, keys, alone, and where each stands first) that share a bucket."""
    bucket = Window.partitionBy("key")
    filed = distinct.select("line", F.explode(bucket_keys(F.col("keys"), F.col("alone"))).alias("key")).where("key IS NOT NULL")
    met = filed.select("key", "line", F.min("line").over(bucket).alias("leader"), F.max("line").over(bucket).alias("last")).where("leader != last").drop("last")
    met = work_table(met, "line-buckets")
    found = distinct.join(met.select("line").distinct(), "line", "left_semi")
    places = found.select("line", F.col("first.row").alias("row"), F.col("first.number").alias("number"))
    sizes = found.select("line", "size")
    texts = work_table(line_texts(places, docs), "line-texts")
    # Long lines that share hardly any pairs of words aren't worth an edit distance.
    common = F.size(F.array_intersect("x_pairs", "y_pairs")) >= LEAST_COMMON * F.greatest(F.size("x_pairs"), F.size("y_pairs"))
    common = F.col("x_pairs").isNull() | F.col("y_pairs").isNull() | common
    both = lambda pairs: pairs.join(texts.toDF("a", "x", "x_pairs"), "a").join(texts.toDF("b", "y", "y_pairs"), "b").where(common)
    compared = lambda pairs: work_table(edit_similar(both(pairs), similarity).select("a", "b"), "line-links")
    # The edit distance is at least the difference in length.
    near = F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * F.lit(similarity) - 1e-6
    pairs = met.where("line != leader").select(F.col("line").alias("a"), F.col("leader").alias("b")).distinct()
    led = compared(pairs.join(sizes.toDF("a", "a_size"), "a").join(sizes.toDF("b", "b_size"), "b").where(near).select("a", "b"))

    groups = star_components(led)
    group = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group"))
    grouped = met.join(group("line"), "line", "left").join(group("leader"), "leader", "left").select("key", "line", F.coalesce("line_group", "line").alias("group"), F.coalesce("leader_group", "leader").alias("leading"))
    grouped = work_table(grouped.join(sizes, "line").select("key", "line", "group", (F.col("group") == F.col("leading")).alias("with_leader"), "size"), "line-buckets")
    # Of two lines in different groups, one at least isn't in the leader's.
    apart = grouped.where("NOT with_leader").select("key", F.col("line").alias("a"), F.col("group").alias("a_group"), F.col("size").alias("a_size"))
    others = apart.join(grouped.withColumnsRenamed({"line": "b", "size": "b_size"}), "key").where("a_group != group AND (with_leader OR a < b)")
    rest = compared(others.where(near).select("a", "b").distinct())
    discard(met, grouped, texts)
    return led.union(rest)


def repeated_lines(docs: DataFrame, similarity: float, least_words: int, least_length: int) -> DataFrame:
    """(row, removed): the numbers of the lines to remove, for each document that has any."""
    # The key comes first, so that texts aren't copied to each of their lines.
    given = docs.where("text IS NOT NULL").select("doc_id", row_key().alias("row"), F.split(plain_words(F.col("text")), "\n").alias("lines"))
    each = given.select("doc_id", "row", F.posexplode("lines").alias("number", "content")).select("doc_id", "row", "number", F.trim("content").alias("content"))
    compared = each.where((F.col("content") != "") & is_long(F.col("content"), least_words, least_length))
    lines = compared.select("doc_id", "row", "number", F.xxhash64("content").alias("line"), F.length("content").alias("size"), sketch(F.col("content")).alias("sketch"))
    lines = work_table(lines, "lines")
    first = F.min(F.struct("doc_id", "row", "number", "size", "sketch"))
    distinct = work_table(lines.groupBy("line").agg(first.alias("first"), F.count("*").alias("n")).select("line", "first.size", "first.sketch.*", F.struct("first.doc_id", "first.row", "first.number").alias("first"), "n"), "distinct-lines")
    # Without the sketches, little is kept for the end.
    wide, lines = lines, work_table(lines.select("doc_id", "row", "number", "line"), "lines")
    discard(wide)
    groups = star_components(similar_lines(distinct, docs, similarity)).withColumnRenamed("node", "line")
    members = work_table(distinct.join(groups, "line", "left").select("line", "first", "n", F.coalesce("component", "line").alias("group")), "line-groups")
    kept = members.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = members.join(kept, "group").select("line", "kept")
    place = F.struct("doc_id", "row", "number")
    removed = work_table(lines.select("doc_id", "row", "number", "line").join(repeated, "line").where(place != F.col("kept")).groupBy("row").agg(F.collect_set("number").alias("removed")), "repeated-lines")
    discard(lines, distinct, members)
    return removed


def deduplicate_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = LEAST_WORDS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without repeated lines in ``text``, plus
    ``removed_lines``, the numbers of the lines taken out (from 0), and ``has_own_lines``.

    A line with fewer than ``least_words`` words and ``least_length`` characters (half as many in
    scripts that don't space words) always stays; 0 compares all lines with a word.  The first
    occurrence is the one in the document with the smallest id (null first), then by line number;
    rows that repeat both id and text lose the same lines.
    ``has_own_lines`` is false if lines were removed and no word is left.  Null texts stay null.
    Columns named like the two new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "removed_lines", "has_own_lines")]
    removed = repeated_lines(docs.select("doc_id", "text"), similarity, least_words, least_length).withColumnsRenamed({"row": "_row", "removed": "_removed"})
    left = let(F.split("text", "\n"), lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"), lambda i: F.get(lines, i)))
    joined = docs.withColumn("_row", row_key()).join(removed, "_row", "left").withColumn("_left", F.when(F.col("_removed").isNotNull(), F.array_join(left, "\n")))
    return joined.select(
        *kept, F.coalesce("_left", "text").alias("text"),
        F.coalesce(F.array_sort("_removed"), F.array().cast("array<int>")).alias("removed_lines"),
        (F.col("_left").isNull() | F.col("_left").rlike(r"[\p{L}\p{N}]")).alias("has_own_lines"),
    )
