"""The streamed table of current ratings against one deduplication of all rows."""

from pyspark.sql import functions as F

from shelfwise.operators import audit, cleaning, dedupe
from shelfwise.operators.serving import rating_sums
from shelfwise.sources.schemas import RATINGS
from shelfwise.streaming import rating_streams

# Made-up ratings: (row id, ISBN, reader, score, review date).
FIRST = [(1, "0195153448", "ann", "5", "2020-01-02"), (2, "0195153448", "bob", "2", "2020-01-01"), (3, "0002005018", "ann", "4", None)]
SECOND = [(4, "0195153448", "ANN", "1", "2021-01-01"), (5, "0195153448", "bob", "3", "2019-01-01"), (6, "0002005018", "cy", "3", "2020-05-05"), (7, "0002005018", "cy", "9", "2022-05-05")]


def staged(spark, rows):
    given = spark.createDataFrame(rows, "staging_rating_id long, identifier_raw string, user_id_raw string, score_raw string, review_time_raw string")
    return given.select(*((F.col(f.name) if f.name in given.columns else F.lit(1 if f.name == "ingestion_run_id" else None)).cast(f.dataType).alias(f.name) for f in RATINGS.staged_schema()))


def test_a_stopped_batch_is_finished_by_its_replay(spark, tmp_path):
    winners, stats = str(tmp_path / "winners"), str(tmp_path / "stats")
    rating_streams.merge_batch(winners, stats)(staged(spark, FIRST), 0)
    rating_streams.merge_batch(winners)(staged(spark, SECOND), 1)  # stopped before the sums were written
    for _ in range(2):
        rating_streams.merge_batch(winners, stats)(staged(spark, SECOND), 1)
    typed = cleaning.type_ratings(audit.accepted(audit.with_issues(staged(spark, FIRST + SECOND), audit.rating_rules())))
    whole = dedupe.split_ranked(dedupe.rank_ratings(typed))[0]
    found = rating_streams.read_latest_ratings(spark, winners)
    assert sorted(r.staging_rating_id for r in found.collect()) == sorted(r.staging_rating_id for r in whole.collect()) == [2, 3, 4, 6]
    counts = {r.isbn10: (r.rating_count, float(r.average_score)) for r in rating_streams.read_book_rating_stats(spark, stats).collect()}
    assert counts == {"0195153448": (2, 1.5), "0002005018": (2, 3.5)}
    assert {r.isbn10: r.n for r in rating_sums(whole).collect()} == {k: n for k, (n, _) in counts.items()}
