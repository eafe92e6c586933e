"""CSV staging and run selection on hand-written files and logs."""

import os

import pytest
from pyspark.sql import functions as F

from bookshop import CLEAN_RATINGS, CLEAN_TITLES, write_bookshop
from shelfwise.operators.runs import RunSelectionError, SelectedRuns, select_runs
from shelfwise.sources.csv_stage import stage_csv
from shelfwise.sources.run_log import RunLog
from shelfwise.plans import jobs
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS
from shelfwise.sources.staging import Staging
from shelfwise.streaming.staging_stream import open_stream_run, start_staging_stream

# Made-up rows in the sources' dialect: doubled quotes, a quoted newline, \N for
# NULL, a quoted empty field and an empty last field, CRLF line ends.
RATINGS_CSV = (
    'isbn,title,user_id,score,review_time,review_summary,helpful_yes,helpful_total\r\n'
    '"0306406152","A ""quoted"" title","u1","4.0","2024-01-01","line one\nline two","1","2"\r\n'
    '"0306406152",\\N,"u2","5.0","","","0",""\r\n'
    '" 0306406152 ","Café","u3","3.5","2024-02-29","a, b","",\\N\r\n'
)


def test_stage_csv_round_trip(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "part-0.csv").write_bytes(RATINGS_CSV.encode("utf-8"))
    log = RunLog(spark, str(tmp_path / "runs"))
    run_id, rows = stage_csv(spark, RATINGS, str(csv_dir), str(tmp_path / "staged_ratings"), log)
    got = sorted(rows.collect(), key=lambda r: r["staging_rating_id"])
    assert [r["user_id_raw"] for r in got] == ["u1", "u2", "u3"]
    assert got[0]["title_raw"] == 'A "quoted" title' and got[0]["review_summary_raw"] == "line one\nline two"
    assert got[1]["title_raw"] is None and got[1]["review_time_raw"] == "" and got[1]["helpful_total_raw"] is None
    assert got[2]["identifier_raw"] == " 0306406152 " and got[2]["title_raw"] == "Café" and got[2]["helpful_total_raw"] is None
    runs = {r["ingestion_run_id"]: r for r in log.current_runs().collect()}
    assert runs[run_id]["status"] == "loaded" and runs[run_id]["finished_at"] is not None
    again, rows2 = stage_csv(spark, RATINGS, str(csv_dir), str(tmp_path / "staged_ratings"), log)
    assert again == run_id + 1
    first_ids = {r["staging_rating_id"] for r in got}
    assert first_ids.isdisjoint({r["staging_rating_id"] for r in rows2.collect()})


def test_broken_file_leaves_run_failed(spark, tmp_path):
    csv_dir = tmp_path / "bx"
    csv_dir.mkdir()
    broken = 'isbn,title,author,published_year,publisher,language,genre\r\n"1","t","a","2000.0","p","en","g","extra"\r\n'
    (csv_dir / "part-0.csv").write_bytes(broken.encode("utf-8"))
    log = RunLog(spark, str(tmp_path / "runs"))
    with pytest.raises(Exception):
        stage_csv(spark, BX_BOOKS, str(csv_dir), str(tmp_path / "staged_bx_books"), log)
    states = [r["status"] for r in log.current_runs().collect()]
    assert states == ["failed"]


def test_run_selection(spark, tmp_path):
    root = str(tmp_path / "shop")
    os.makedirs(root)
    write_bookshop(spark, root)
    runs = Staging(spark, root).load_runs()
    assert select_runs(runs) == SelectedRuns(21, 22, 23)
    with pytest.raises(RunSelectionError, match="belongs to"):
        select_runs(runs, SelectedRuns(22, 22, 23))
    with pytest.raises(RunSelectionError, match="loading"):
        select_runs(runs, SelectedRuns(30, 22, 23))
    with pytest.raises(RunSelectionError, match="bx_books"):
        select_runs(runs.where(F.col("source_name") != "bx_books"))


def write_csv(path, spec, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(f'"{v}"' for v in row) + "\r\n" for row in [spec.csv_header, *rows]), newline="")


def test_ids_rise_by_file_and_line(spark, tmp_path):
    """Made-up rows; the files differ in size, which decides how Spark deals them out."""
    names = {"a.csv": 2, "b.csv": 200, "c.csv": 0, "d.csv": 40}
    for name, n in names.items():
        write_csv(tmp_path / "in" / name, BX_BOOKS, [("1", f"{name} {i:03d}", "", "", "", "", "x") for i in range(n)])
    _, rows = stage_csv(spark, BX_BOOKS, str(tmp_path / "in"), str(tmp_path / "staged_bx_books"), RunLog(spark, str(tmp_path / "runs")))
    found = sorted((r.staging_bx_book_id, r.title_raw) for r in rows.collect())
    assert [i - found[0][0] for i, _ in found] == list(range(242)) and [t for _, t in found] == sorted(t for _, t in found)


def test_loaded_files_feed_a_refresh(spark, tmp_path):
    """All three sources staged from files, one with a header alone; then refreshed."""
    root, log = str(tmp_path / "staging"), RunLog(spark, str(tmp_path / "staging" / "load_runs"))
    loads = []
    for spec, rows in ((RATINGS, CLEAN_RATINGS), (AMAZON_BOOKS, CLEAN_TITLES), (BX_BOOKS, []), (RATINGS, CLEAN_RATINGS[:1])):
        write_csv(tmp_path / f"in{len(loads)}" / "part.csv", spec, rows)
        run, staged = stage_csv(spark, spec, str(tmp_path / f"in{len(loads)}"), f"{root}/{spec.table}", log)
        assert staged.count() == len(rows)
        loads.append(run)
    newest = jobs.refresh_core(spark, root).first()
    assert newest.error_message is None
    assert (newest.status, newest.amazon_rating_run_id, newest.ratings_loaded) == ("succeeded", loads[3], 1)
    chosen = jobs.refresh_core(spark, root, runs=SelectedRuns(*loads[:3])).first()
    assert (chosen.status, chosen.ratings_loaded, chosen.ratings_rows_rejected) == ("succeeded", 2, 0)
    changes = jobs.ratings_run_diff(spark, root, new_run=loads[3]).collect()
    assert len(changes) == 1
    with pytest.raises(ValueError, match="not two loaded"):
        jobs.ratings_run_diff(spark, root, old_run=loads[1])


def test_a_stream_and_a_load_never_share_ids(spark, tmp_path):
    """A stream's run stays open while files are loaded into the same table (made-up rows)."""
    table, log, landing = str(tmp_path / "staged_bx_books"), RunLog(spark, str(tmp_path / "runs")), tmp_path / "landing"
    rows = [("1", f"title {i}", "", "", "", "", "x") for i in range(5)]
    run, _ = open_stream_run(log, BX_BOOKS, str(landing))
    for i in range(2):
        write_csv(landing / f"{i}.csv", BX_BOOKS, rows)
        start_staging_stream(spark, BX_BOOKS, str(landing), table, str(tmp_path / "checkpoint"), run).awaitTermination()
        write_csv(tmp_path / f"load{i}" / "part.csv", BX_BOOKS, rows)
        stage_csv(spark, BX_BOOKS, str(tmp_path / f"load{i}"), table, log)
    staged = spark.read.schema(BX_BOOKS.staged_schema()).parquet(table)
    assert staged.count() == 20 == staged.select("staging_bx_book_id").distinct().count()
