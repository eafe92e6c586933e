"""Column functions on hand-made edge values."""

import re
import zlib
from fractions import Fraction

from pyspark.sql import functions as F

from shelfwise.functions.isbn import identifier_issue, is_valid_isbn10
from shelfwise.functions.signature import crc32_signature
from shelfwise.functions.taxonomy import canonical_genre
from shelfwise.functions.values import (
    helpfulness_is_invalid,
    is_valid_review_date,
    is_valid_score,
    mean_2dp,
    published_year_is_invalid,
    score_value,
    typed_score,
)
from shelfwise.operators.audit import user_id_rule


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_identifier_issues(spark):
    vals = ["  123456789x ", None, "0-306-40615-2", "b0abc", "0306406152", "9780306406157", "030640615X", "\t0306406152"]
    assert one_col(spark, vals, identifier_issue) == [
        None, "missing_identifier", "invalid_isbn10", "unsupported_asin", None, "invalid_isbn10", "invalid_isbn10",
        "invalid_isbn10",
    ]
    assert one_col(spark, ["0306406152\n"], is_valid_isbn10) == [False]


def test_user_id_length(spark):
    vals = ["u" * 50, "u" * 51, "  ", None, " " + "u" * 50 + " "]
    got = one_col(spark, vals, lambda c: user_id_rule("v").fails)
    assert got == [False, True, True, True, False]


def test_scores(spark):
    good = ["5.004", "0.995", "4.249", "4.25", "5", " 3.0 ", "0004.5"]
    assert [str(x) for x in one_col(spark, good, typed_score)] == ["5.0", "1.0", "4.2", "4.3", "5.0", "3.0", "4.5"]
    bad = [None, "+4", "4.", ".5", "1e0", "3,5", "n/a", "0.0", "5.5", "10", "100", "9" * 60, "5.005"]
    assert one_col(spark, bad, is_valid_score) == [False] * len(bad)


def test_review_dates(spark):
    vals = ["", "2024-02-29", "2023-02-29", "2024-2-1", "0999-01-01", " 2024-01-01", "2020/01/05", "1700000000", None]
    assert one_col(spark, vals, is_valid_review_date) == [True, True, False, False, False, False, False, False, True]


def test_helpfulness(spark):
    df = spark.createDataFrame(
        [("", "3"), ("-1", "3"), (" 3", "5"), ("n/a", "2"), ("9", "2"), ("2", "9"), ("4294967296", "4294967297"),
         ("1", "0004294967295"), ("00012", "9")],
        "y string, t string",
    )
    got = [r[0] for r in df.select(helpfulness_is_invalid("y", "t")).collect()]
    assert got == [False, True, True, True, True, False, True, False, True]


def test_vote_counts_are_compared_without_replacing_text(spark):
    rows = spark.createDataFrame([("007", "7"), ("8", "007"), ("0", "000"), ("0004294967296", "9")], "y string, t string")
    invalid = helpfulness_is_invalid("y", "t")
    assert [r[0] for r in rows.select(invalid).collect()] == [False, True, False, True]
    assert "regexp_replace" not in str(invalid)  # it took most of the time of all row rules


def test_published_years(spark):
    vals = ["2005.0", "2005.00", "2005.5", "1449", "1450", "2027", "2028", "0", "unknown", "19 99", "", None]
    bx = one_col(spark, vals, lambda c: published_year_is_invalid(c, True, 2026))
    amazon = one_col(spark, vals, lambda c: published_year_is_invalid(c, False, 2026))
    assert bx == [False, False, True, True, False, False, True, True, True, True, False, False]
    assert amazon == [True, True, True, True, False, False, True, True, True, True, False, False]


def test_taxonomy(spark):
    labels = ["science fiction", "computer science", "nonfiction", "cooking", "nineteenth century",
              "historical fiction", "self help", "war fictión", "Mystery"]
    assert one_col(spark, labels, canonical_genre) == [
        "sci-fi", "technology-computers", "fiction", "other", "young-adult", "history", "self-help", "fiction", "mystery",
    ]


def test_exact_mean(spark):
    cases = [(1, 2), (45, 2), (8499, 2000), (125, 1), (0, 0), (4, 3), (13, 8)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()]
    for (s, n), g in zip(cases, got):
        if n == 0:
            assert g is None
            continue
        exact = Fraction(s, 10 * n)
        want = Fraction(int(exact * 100 + Fraction(1, 2)), 100)
        assert Fraction(str(g)) == want


def test_crc32_signature_matches_zlib(spark):
    rows = [("0306406152", "Title é", None), ("0000000000", "x", 1999)]
    df = spark.createDataFrame(rows, "a string, b string, c int")
    got = df.agg(crc32_signature(["a", "b", "c"])).first()[0]
    want = 0
    for a, b, c in rows:
        text = "\u001f".join(["<null>" if v is None else str(v) for v in (a, b, c)])
        want ^= zlib.crc32(text.encode("utf-8"))
    assert got == want
    assert df.where("false").agg(crc32_signature(["a"])).first()[0] == 0


def test_rating_rules_fit_a_method_that_the_jvm_compiles(spark, capsys):
    from shelfwise.operators.audit import accepted, rating_rules, with_issues
    from shelfwise.operators.cleaning import type_ratings

    raw = ["identifier_raw", "title_raw", "user_id_raw", "score_raw", "review_time_raw", "review_summary_raw", "helpful_yes_raw", "helpful_total_raw"]
    staged = spark.range(9).select(F.col("id").alias("staging_rating_id"), F.col("id").alias("ingestion_run_id"), *[F.concat(F.lit(c), F.col("id")).alias(c) for c in raw])
    type_ratings(accepted(with_issues(staged, rating_rules()))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_scores_are_cut_after_three_places(spark):
    vals = ["0", "000", "05", "010", "4.9999", "0004.25", "12.5", "5.", ".5", "5\n", " 3 ", "1e0", "", None]
    want = ["0.000", "0.000", "5.000", None, "4.999", "4.250", None, None, None, None, "3.000", None, None, None]
    assert [None if v is None else str(v) for v in one_col(spark, vals, score_value)] == want
