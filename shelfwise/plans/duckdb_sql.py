"""What the curation jobs return, stated as DuckDB SQL over the staging tables.

This is an independent statement of the jobs' semantics, used by the tests to
check the Spark plans: the views ``load_runs``, ``staged_ratings``,
``staged_amazon_books`` and ``staged_bx_books`` are registered over the same
Parquet files, and each statement below must return the same rows as its job.
Case- and accent-insensitive matching is approximated with
``lower(strip_accents(...))`` after folding the Latin letters that carry no
decomposable accent (ø, ł, đ).
"""

from __future__ import annotations


def _ck(x: str) -> str:
    """Case- and accent-insensitive key of x."""
    return f"lower(strip_accents(translate({x}, 'øØłŁđĐ', 'oOlLdD')))"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _clean(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _ws(x: str) -> str:
    return f"regexp_replace(trim({x}, ' '), '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+', ' ', 'g')"


def _isbn_valid(x: str) -> str:
    v = f"upper(trim({x}, ' '))"
    terms = " + ".join(
        f"{11 - i} * (CASE WHEN substr({v}, {i}, 1) = 'X' THEN 10 ELSE ascii(substr({v}, {i}, 1)) - 48 END)"
        for i in range(1, 11)
    )
    return f"coalesce(CASE WHEN regexp_full_match({v}, '[0-9]{{9}}[0-9X]') THEN ({terms}) % 11 = 0 END, false)"


def _isbn_issue(x: str) -> str:
    return (
        f"CASE WHEN {_blank(x)} THEN 'missing_identifier' "
        f"WHEN starts_with(upper(trim({x}, ' ')), 'B0') THEN 'unsupported_asin' "
        f"WHEN NOT {_isbn_valid(x)} THEN 'invalid_isbn10' END"
    )


def _score_text(x: str) -> str:
    s = f"trim({x}, ' ')"
    whole = f"ltrim(regexp_extract({s}, '^([0-9]+)', 1), '0')"
    frac = f"rpad(substr(regexp_extract({s}, '\\.([0-9]+)$', 1), 1, 3), 3, '0')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]+(\\.[0-9]+)?') AND length({whole}) <= 1 "
        f"THEN CAST((CASE WHEN {whole} = '' THEN '0' ELSE {whole} END) || '.' || {frac} AS DECIMAL(5,3)) END"
    )


def _score_valid(x: str) -> str:
    return f"coalesce(round({_score_text(x)}, 2) BETWEEN 1 AND 5, false)"


def _date_valid(x: str) -> str:
    return (
        f"({_blank(x)} OR coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND year(try_strptime({x}, '%Y-%m-%d')) >= 1000, false))"
    )


def _digits(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]+'), false)"


def _gt(a: str, b: str) -> str:
    a0, b0 = f"ltrim({a}, '0')", f"ltrim({b}, '0')"
    return f"(length({a0}) > length({b0}) OR (length({a0}) = length({b0}) AND {a0} > {b0}))"


def _help_invalid(y: str, t: str) -> str:
    lim = "'4294967295'"
    return (
        f"((NOT {_blank(y)} AND NOT {_digits(y)}) OR (NOT {_blank(t)} AND NOT {_digits(t)}) "
        f"OR ({_digits(y)} AND {_gt(y, lim)}) OR ({_digits(t)} AND {_gt(t, lim)}) "
        f"OR ({_digits(y)} AND {_digits(t)} AND {_gt(y, t)}))"
    )


def _year_value(x: str, dot_zero: bool, as_of: int) -> str:
    shape = "[0-9]{4}(\\.0+)?" if dot_zero else "[0-9]{4}"
    y = f"CAST(substr({x}, 1, 4) AS INTEGER)"
    return f"CASE WHEN coalesce(regexp_full_match({x}, '{shape}'), false) AND {y} BETWEEN 1450 AND {as_of + 1} THEN {y} END"


def _year_invalid(x: str, dot_zero: bool, as_of: int) -> str:
    return f"(NOT {_blank(x)} AND ({_year_value(x, dot_zero, as_of)}) IS NULL)"


def _mean(tenths: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST(((20 * {tenths} + {n}) // (2 * {n})) / 100.0 AS DECIMAL(4,2)) END"


AS_OF_YEAR = 2026

_GENRE_CLASSES = [
    ("sci-fi", ("science fiction", "sci-fi", "scifi")),
    ("children", ("juvenile fiction", "children", "picture book")),
    ("young-adult", ("young adult", "teen")),
    ("romance", ("romance",)),
    ("fantasy", ("fantasy",)),
    ("mystery", ("mystery", "detective")),
    ("thriller", ("thriller", "suspense")),
    ("horror", ("horror",)),
    ("biography", ("biograph", "memoir")),
    ("history", ("histor",)),
    ("business-economics", ("business", "econom", "finance")),
    ("health-fitness", ("health", "fitness", "nutrition")),
    ("medical", ("medical", "medicine")),
    ("psychology", ("psychology",)),
    ("self-help", ("self-help", "self help")),
    ("religion-spirituality", ("religion", "spiritual", "christian")),
    ("technology-computers", ("computer", "programming", "software", "technology")),
    ("science", ("science",)),
    ("fiction", ("fiction",)),
]


def _genre_case(x: str) -> str:
    k = _ck(x)
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({k}, '{s}')" for s in subs) + f" THEN '{name}'" for name, subs in _GENRE_CLASSES
    )
    return f"CASE {whens} ELSE 'other' END"


CTES = f"""
sel AS (
  SELECT source_name, max(ingestion_run_id) AS run_id FROM load_runs
  WHERE status = 'loaded' AND source_name IN ('amazon_ratings', 'amazon_books', 'bx_books') GROUP BY source_name),
r AS (SELECT * FROM staged_ratings WHERE ingestion_run_id = (SELECT run_id FROM sel WHERE source_name = 'amazon_ratings')),
a AS (SELECT * FROM staged_amazon_books WHERE ingestion_run_id = (SELECT run_id FROM sel WHERE source_name = 'amazon_books')),
b AS (SELECT * FROM staged_bx_books WHERE ingestion_run_id = (SELECT run_id FROM sel WHERE source_name = 'bx_books')),
r_issues AS (
  SELECT staging_rating_id AS source_record_id, ingestion_run_id, {_isbn_issue('identifier_raw')} AS reason_code, 'reject_record' AS disposition FROM r
  UNION ALL SELECT staging_rating_id, ingestion_run_id, CASE WHEN {_blank('user_id_raw')} OR length(trim(user_id_raw, ' ')) > 50 THEN 'invalid_user_id' END, 'reject_record' FROM r
  UNION ALL SELECT staging_rating_id, ingestion_run_id, CASE WHEN NOT {_score_valid('score_raw')} THEN 'invalid_score' END, 'reject_record' FROM r
  UNION ALL SELECT staging_rating_id, ingestion_run_id, CASE WHEN NOT {_date_valid('review_time_raw')} THEN 'invalid_review_date' END, 'reject_record' FROM r
  UNION ALL SELECT staging_rating_id, ingestion_run_id, CASE WHEN {_help_invalid('helpful_yes_raw', 'helpful_total_raw')} THEN 'invalid_helpfulness' END, 'null_field' FROM r),
r_rule AS (SELECT * FROM r_issues WHERE reason_code IS NOT NULL),
typed AS (
  SELECT staging_rating_id, ingestion_run_id,
    upper(trim(identifier_raw, ' ')) AS isbn10,
    {_clean('title_raw')} AS title,
    trim(user_id_raw, ' ') AS source_user_id,
    CAST(round({_score_text('score_raw')}, 1) AS DECIMAL(2,1)) AS score,
    CASE WHEN NOT {_blank('review_time_raw')} THEN CAST(try_strptime(review_time_raw, '%Y-%m-%d') AS DATE) END AS review_time,
    {_clean('review_summary_raw')} AS review_summary,
    CASE WHEN NOT hb AND {_digits('helpful_yes_raw')} THEN CAST(helpful_yes_raw AS BIGINT) END AS helpful_yes,
    CASE WHEN NOT hb AND {_digits('helpful_total_raw')} THEN CAST(helpful_total_raw AS BIGINT) END AS helpful_total
  FROM (SELECT *, {_help_invalid('helpful_yes_raw', 'helpful_total_raw')} AS hb FROM r) x
  WHERE staging_rating_id NOT IN (SELECT source_record_id FROM r_rule WHERE disposition = 'reject_record')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isbn10, {_ck('source_user_id')}
    ORDER BY review_time DESC NULLS LAST, staging_rating_id DESC) AS rk FROM typed),
winners AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1),
losers AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk > 1),
tcounts AS (
  SELECT isbn10, min(title) AS title, {_ck('title')} AS tk, count(*) AS n FROM winners WHERE title IS NOT NULL
  GROUP BY isbn10, {_ck('title')}),
modal AS (
  SELECT isbn10, title FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn10 ORDER BY n DESC, tk ASC) AS rk FROM tcounts) WHERE rk = 1),
tmap AS (
  SELECT min(t) AS title_key, min(i) AS isbn10, count(DISTINCT i) AS identifier_count FROM (
    SELECT trim(title_raw, ' ') AS t, upper(trim(identifier_raw, ' ')) AS i FROM r
    WHERE {_isbn_valid('identifier_raw')} AND NOT {_blank('title_raw')}) GROUP BY {_ck('t')}),
alinks AS (
  SELECT a.*, CASE WHEN m.identifier_count IS NULL THEN 'unmatched_title' WHEN m.identifier_count = 1 THEN 'linked'
    ELSE 'ambiguous_title_mapping' END AS outcome,
    CASE WHEN m.identifier_count = 1 THEN m.isbn10 END AS isbn10
  FROM a LEFT JOIN tmap m ON {_ck("trim(a.title_raw, ' ')")} = {_ck('m.title_key')}
  WHERE NOT {_blank('a.title_raw')}),
a_issues AS (
  SELECT staging_amazon_book_id AS source_record_id, ingestion_run_id, 'missing_title' AS reason_code, 'reject_record' AS disposition FROM a WHERE {_blank('title_raw')}
  UNION ALL SELECT staging_amazon_book_id, ingestion_run_id, 'invalid_published_year', 'null_field' FROM a WHERE {_year_invalid('published_year_raw', False, AS_OF_YEAR)}
  UNION ALL SELECT staging_amazon_book_id, ingestion_run_id, outcome, 'reject_record' FROM alinks WHERE outcome <> 'linked'),
b_issues AS (
  SELECT staging_bx_book_id AS source_record_id, ingestion_run_id, {_isbn_issue('identifier_raw')} AS reason_code, 'reject_record' AS disposition FROM b WHERE {_isbn_issue('identifier_raw')} IS NOT NULL
  UNION ALL SELECT staging_bx_book_id, ingestion_run_id, 'invalid_published_year', 'null_field' FROM b WHERE {_year_invalid('published_year_raw', True, AS_OF_YEAR)}),
best_b AS (
  SELECT * EXCLUDE (rk, c) FROM (
    SELECT upper(trim(identifier_raw, ' ')) AS isbn10, staging_bx_book_id,
      {_clean('title_raw')} AS title, {_clean('author_raw')} AS author_text, {_clean('publisher_raw')} AS publisher_name,
      {_clean('genre_raw')} AS genre_text, {_year_value('published_year_raw', True, AS_OF_YEAR)} AS published_year,
      lower({_clean('language_raw')}) AS language_code,
      (CASE WHEN {_blank('title_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('author_raw')} THEN 0 ELSE 1 END
       + CASE WHEN {_blank('publisher_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('genre_raw')} THEN 0 ELSE 1 END) AS c,
      row_number() OVER (PARTITION BY upper(trim(identifier_raw, ' ')) ORDER BY
      (CASE WHEN {_blank('title_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('author_raw')} THEN 0 ELSE 1 END
       + CASE WHEN {_blank('publisher_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('genre_raw')} THEN 0 ELSE 1 END) DESC,
       staging_bx_book_id DESC) AS rk
    FROM b WHERE {_isbn_issue('identifier_raw')} IS NULL) WHERE rk = 1),
best_a AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT isbn10, staging_amazon_book_id, {_clean('title_raw')} AS title, {_clean('description_raw')} AS description,
      {_clean('author_raw')} AS author_text, {_clean('publisher_raw')} AS publisher_name, {_clean('genre_raw')} AS genre_text,
      {_year_value('published_year_raw', False, AS_OF_YEAR)} AS published_year,
      row_number() OVER (PARTITION BY isbn10 ORDER BY
      (CASE WHEN {_blank('description_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('author_raw')} THEN 0 ELSE 1 END
       + CASE WHEN {_blank('publisher_raw')} THEN 0 ELSE 1 END + CASE WHEN {_blank('genre_raw')} THEN 0 ELSE 1 END) DESC,
       staging_amazon_book_id DESC) AS rk
    FROM alinks WHERE outcome = 'linked') WHERE rk = 1),
resolved AS (
  SELECT w.isbn10, coalesce(m.title, ba.title, bb.title) AS title, ba.description,
    coalesce(ba.author_text, bb.author_text) AS author_text, coalesce(ba.publisher_name, bb.publisher_name) AS publisher_name,
    coalesce(bb.genre_text, ba.genre_text) AS genre_text, coalesce(bb.published_year, ba.published_year) AS published_year,
    bb.language_code,
    CASE WHEN ba.isbn10 IS NOT NULL AND bb.isbn10 IS NOT NULL THEN 'combined' WHEN ba.isbn10 IS NOT NULL THEN 'amazon_metadata'
      WHEN bb.isbn10 IS NOT NULL THEN 'bx_metadata' ELSE 'ratings' END AS metadata_source
  FROM (SELECT DISTINCT isbn10 FROM winners) w LEFT JOIN modal m USING (isbn10)
    LEFT JOIN best_a ba ON ba.isbn10 = w.isbn10 LEFT JOIN best_b bb ON bb.isbn10 = w.isbn10),
gate AS (
  SELECT w.staging_rating_id AS source_record_id, w.ingestion_run_id, w.isbn10,
    CASE WHEN {_blank('x.title')} THEN 'missing_book_title' ELSE 'title_too_long' END AS reason_code, 'reject_record' AS disposition
  FROM winners w JOIN resolved x USING (isbn10) WHERE {_blank('x.title')} OR length(x.title) > 500),
eligible AS (SELECT * FROM resolved WHERE NOT {_blank('title')} AND length(title) <= 500),
atok_raw AS (
  SELECT isbn10, {_ws('piece')} AS name FROM (SELECT isbn10, unnest(string_split(author_text, ',')) AS piece FROM eligible WHERE author_text IS NOT NULL)
  WHERE NOT {_blank('piece')}),
atok AS (
  SELECT isbn10, min(name) AS author_name, lower(min(name)) AS author_key FROM (SELECT DISTINCT * FROM atok_raw WHERE length(name) <= 500)
  GROUP BY isbn10, {_ck('name')}),
gtok_raw AS (
  SELECT isbn10, lower({_ws('piece')}) AS genre_name FROM (SELECT isbn10, unnest(string_split(genre_text, ',')) AS piece FROM eligible WHERE genre_text IS NOT NULL)
  WHERE NOT {_blank('piece')}),
gtok AS (
  SELECT isbn10, min(genre_name) AS genre_name FROM (SELECT DISTINCT * FROM gtok_raw WHERE length(genre_name) <= 255)
  GROUP BY isbn10, {_ck('genre_name')}),
genres AS (
  SELECT genre_name, {_genre_case('genre_name')} AS canonical_genre FROM (
    SELECT min(genre_name) AS genre_name FROM (SELECT DISTINCT genre_name FROM gtok) GROUP BY {_ck('genre_name')})),
pubnames AS (
  SELECT isbn10, {_ws('publisher_name')} AS name FROM eligible WHERE NOT {_blank('publisher_name')}
    AND NOT {_blank(_ws('publisher_name'))} AND length({_ws('publisher_name')}) <= 500),
publishers AS (
  SELECT lower(min(name)) AS publisher_key, min(name) AS publisher_name FROM pubnames GROUP BY {_ck('lower(name)')}),
books AS (
  SELECT e.isbn10, e.title, e.description, e.published_year, substr(e.language_code, 1, 10) AS language_code, e.metadata_source, p.publisher_key
  FROM eligible e LEFT JOIN pubnames n USING (isbn10) LEFT JOIN publishers p ON {_ck('lower(n.name)')} = {_ck('p.publisher_key')}),
kept AS (SELECT * FROM winners WHERE isbn10 IN (SELECT isbn10 FROM books)),
readers AS (SELECT min(source_user_id) AS source_user_id FROM kept GROUP BY {_ck('source_user_id')}),
ratings AS (
  SELECT k.isbn10, d.source_user_id, k.score, k.review_time, k.review_summary, k.helpful_yes, k.helpful_total,
    k.staging_rating_id AS source_staging_rating_id
  FROM kept k JOIN readers d ON {_ck('k.source_user_id')} = {_ck('d.source_user_id')}),
authors AS (SELECT lower(min(author_name)) AS author_key, min(author_name) AS author_name FROM (SELECT DISTINCT author_name FROM atok) GROUP BY {_ck('author_name')}),
book_authors AS (
  SELECT DISTINCT t.isbn10, x.author_key FROM atok t JOIN authors x ON {_ck('t.author_key')} = {_ck('x.author_key')}
  WHERE t.isbn10 IN (SELECT isbn10 FROM books)),
book_genres AS (
  SELECT DISTINCT t.isbn10, g.genre_name FROM gtok t JOIN genres g ON {_ck('t.genre_name')} = {_ck('g.genre_name')}
  WHERE t.isbn10 IN (SELECT isbn10 FROM books)),
canon AS (
  SELECT DISTINCT bg.isbn10, bk.title, g.canonical_genre FROM book_genres bg JOIN genres g USING (genre_name) JOIN books bk USING (isbn10)),
ledger AS (
  SELECT ingestion_run_id, 'stg_amazon_rating' AS source_table, source_record_id, reason_code, disposition FROM r_rule
  UNION ALL SELECT ingestion_run_id, 'stg_amazon_rating', staging_rating_id, 'duplicate_user_book_rating', 'reject_record' FROM losers
  UNION ALL SELECT ingestion_run_id, 'stg_amazon_rating', source_record_id, reason_code, disposition FROM gate
  UNION ALL SELECT ingestion_run_id, 'stg_amazon_book', source_record_id, reason_code, disposition FROM a_issues
  UNION ALL SELECT ingestion_run_id, 'stg_bx_book', source_record_id, reason_code, disposition FROM b_issues),
pos AS (SELECT isbn10, source_user_id, score FROM ratings WHERE score >= 4.0),
seed AS (
  SELECT isbn10 FROM (SELECT isbn10, count(*) AS n FROM pos GROUP BY isbn10) ORDER BY n DESC, isbn10 ASC LIMIT 1),
cooc AS (
  SELECT isbn10, count(DISTINCT source_user_id) AS shared_positive_readers,
    {_mean('sum(CAST(score * 10 AS BIGINT))', 'count(*)')} AS average_candidate_score
  FROM pos WHERE isbn10 NOT IN (SELECT isbn10 FROM seed)
    AND source_user_id IN (SELECT source_user_id FROM pos WHERE isbn10 IN (SELECT isbn10 FROM seed))
  GROUP BY isbn10 HAVING count(DISTINCT source_user_id) >= 5),
book_sums AS (SELECT isbn10, count(*) AS n, sum(CAST(score * 10 AS BIGINT)) AS t FROM ratings GROUP BY isbn10)
"""


def _with(select: str) -> str:
    return "WITH " + CTES.strip() + "\n" + select


LATEST_LOADED_RUNS = _with("SELECT source_name, run_id AS ingestion_run_id FROM sel")
AUDIT_RATING_IDENTIFIERS = _with(
    "SELECT source_record_id, reason_code, disposition FROM r_rule WHERE reason_code IN ('missing_identifier', 'unsupported_asin', 'invalid_isbn10')"
)
AUDIT_USER_IDS = _with("SELECT source_record_id, reason_code, disposition FROM r_rule WHERE reason_code = 'invalid_user_id'")
AUDIT_SCORES = _with("SELECT source_record_id, reason_code, disposition FROM r_rule WHERE reason_code = 'invalid_score'")
AUDIT_REVIEW_DATES = _with("SELECT source_record_id, reason_code, disposition FROM r_rule WHERE reason_code = 'invalid_review_date'")
AUDIT_HELPFULNESS = _with("SELECT source_record_id, reason_code, disposition FROM r_rule WHERE reason_code = 'invalid_helpfulness'")
AUDIT_BX_IDENTIFIERS = _with(
    "SELECT source_record_id, reason_code, disposition FROM b_issues WHERE reason_code <> 'invalid_published_year'"
)
AUDIT_METADATA_TITLES = _with("SELECT source_record_id, reason_code, disposition FROM a_issues WHERE reason_code = 'missing_title'")
AUDIT_PUBLISHED_YEARS = _with(
    "SELECT 'stg_amazon_book' AS source_table, source_record_id, reason_code, disposition FROM a_issues WHERE reason_code = 'invalid_published_year' "
    "UNION ALL SELECT 'stg_bx_book', source_record_id, reason_code, disposition FROM b_issues WHERE reason_code = 'invalid_published_year'"
)
TYPED_RATINGS = _with(
    "SELECT staging_rating_id, isbn10, title, source_user_id, score, review_time, review_summary, helpful_yes, helpful_total FROM typed"
)
RATING_WINNERS = _with(
    "SELECT staging_rating_id, isbn10, title, source_user_id, score, review_time, review_summary, helpful_yes, helpful_total FROM winners"
)
TITLE_IDENTIFIER_MAP = _with("SELECT title_key, isbn10, identifier_count FROM tmap")
LINK_AMAZON_TITLES = _with("SELECT staging_amazon_book_id, isbn10, outcome FROM alinks")
MODAL_TITLES = _with("SELECT isbn10, title FROM modal")
TITLE_CONFLICTS = _with(
    "SELECT isbn10, count(*) AS distinct_titles, CAST(sum(n) AS BIGINT) AS titled_ratings, CAST(max(n) AS DOUBLE) / sum(n) AS modal_share "
    "FROM tcounts GROUP BY isbn10 HAVING count(*) >= 2"
)
BEST_BX_METADATA = _with("SELECT * FROM best_b")
BEST_AMAZON_METADATA = _with("SELECT * FROM best_a")
RESOLVE_BOOKS = _with("SELECT * FROM resolved")
TITLE_GATE_ISSUES = _with("SELECT source_record_id, isbn10, reason_code, disposition FROM gate")
AUTHOR_TOKENS = _with("SELECT isbn10, author_name, author_key FROM atok")
GENRE_TOKENS = _with("SELECT isbn10, genre_name FROM gtok")
CORE_GENRES = _with("SELECT genre_name, canonical_genre FROM genres")
CORE_PUBLISHERS = _with("SELECT publisher_key, publisher_name FROM publishers")
CORE_BOOKS = _with("SELECT * FROM books")
CORE_READERS = _with("SELECT source_user_id FROM readers")
CORE_RATINGS = _with("SELECT * FROM ratings")
CORE_AUTHORS = _with("SELECT author_key, author_name FROM authors")
CORE_BOOK_AUTHORS = _with("SELECT isbn10, author_key FROM book_authors")
CORE_BOOK_GENRES = _with("SELECT isbn10, genre_name FROM book_genres")
REJECTION_LEDGER = _with("SELECT ingestion_run_id, source_table, source_record_id, reason_code, disposition FROM ledger")
REJECTED_COUNTS = _with(
    "SELECT s.run_id AS ingestion_run_id, CAST(count(DISTINCT (l.source_table, l.source_record_id)) AS BIGINT) AS rows_rejected "
    "FROM sel s LEFT JOIN ledger l ON l.ingestion_run_id = s.run_id AND l.disposition = 'reject_record' GROUP BY s.run_id"
)
RECONCILE_RATINGS = _with(
    "SELECT (SELECT run_id FROM sel WHERE source_name = 'amazon_ratings') AS ingestion_run_id, "
    "(SELECT count(*) FROM r) AS staged_rows, (SELECT count(*) FROM ratings) AS accepted_rows, "
    "(SELECT count(DISTINCT source_record_id) FROM ledger WHERE source_table = 'stg_amazon_rating' AND disposition = 'reject_record') AS rejected_rows, "
    "(SELECT count(*) FROM r) - (SELECT count(*) FROM ratings) - "
    "(SELECT count(DISTINCT source_record_id) FROM ledger WHERE source_table = 'stg_amazon_rating' AND disposition = 'reject_record') AS unexplained_rows"
)
REJECTION_PROFILE = _with(
    "SELECT s.source_name, l.disposition, l.reason_code, CAST(count(DISTINCT (l.source_table, l.source_record_id)) AS BIGINT) AS affected_records "
    "FROM ledger l JOIN sel s ON s.run_id = l.ingestion_run_id GROUP BY 1, 2, 3"
)
FIELD_COVERAGE = _with(
    "SELECT CAST(count(*) AS BIGINT) AS total_books, CAST(count(*) FILTER (WHERE publisher_key IS NULL) AS BIGINT) AS books_without_publisher, "
    "CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS books_without_description, "
    "CAST(count(*) FILTER (WHERE published_year IS NULL) AS BIGINT) AS books_without_published_year, "
    "CAST(count(*) FILTER (WHERE language_code IS NULL) AS BIGINT) AS books_without_language FROM books"
)
RELATIONSHIP_COVERAGE = _with(
    "SELECT CAST(count(*) AS BIGINT) AS total_books, "
    "CAST(count(*) FILTER (WHERE isbn10 NOT IN (SELECT isbn10 FROM book_authors)) AS BIGINT) AS books_without_author, "
    "CAST(count(*) FILTER (WHERE isbn10 NOT IN (SELECT isbn10 FROM book_genres)) AS BIGINT) AS books_without_genre FROM books"
)
ORPHAN_REPORT = _with(
    "SELECT 'rating_without_book' AS check_name, CAST(count(*) AS BIGINT) AS violation_count FROM ratings WHERE isbn10 NOT IN (SELECT isbn10 FROM books) "
    "UNION ALL SELECT 'rating_without_reader', count(*) FROM ratings WHERE source_user_id NOT IN (SELECT source_user_id FROM readers) "
    "UNION ALL SELECT 'book_author_without_book', count(*) FROM book_authors WHERE isbn10 NOT IN (SELECT isbn10 FROM books) "
    "UNION ALL SELECT 'book_author_without_author', count(*) FROM book_authors WHERE author_key NOT IN (SELECT author_key FROM authors) "
    "UNION ALL SELECT 'book_genre_without_book', count(*) FROM book_genres WHERE isbn10 NOT IN (SELECT isbn10 FROM books) "
    "UNION ALL SELECT 'book_genre_without_genre', count(*) FROM book_genres WHERE genre_name NOT IN (SELECT genre_name FROM genres)"
)
DOMAIN_REPORT = _with(
    f"SELECT 'invalid_isbn10' AS check_name, CAST(count(*) AS BIGINT) AS violation_count FROM books WHERE NOT {_isbn_valid('isbn10')} "
    f"UNION ALL SELECT 'missing_or_long_title', count(*) FROM books WHERE {_blank('title')} OR length(title) > 500 "
    "UNION ALL SELECT 'invalid_rating_score', count(*) FROM ratings WHERE score NOT BETWEEN 1.0 AND 5.0 "
    "UNION ALL SELECT 'invalid_helpfulness', count(*) FROM ratings WHERE helpful_yes > helpful_total "
    "UNION ALL SELECT 'duplicate_user_book_rating', count(*) FROM (SELECT isbn10, source_user_id FROM ratings GROUP BY 1, 2 HAVING count(*) > 1)"
)
BOOK_CANONICAL_GENRES = _with("SELECT isbn10, title, canonical_genre FROM canon")
BOOK_RATING_STATS = _with(
    f"SELECT b.isbn10, b.title, CAST(coalesce(s.n, 0) AS BIGINT) AS rating_count, {_mean('s.t', 's.n')} AS average_score "
    "FROM books b LEFT JOIN book_sums s USING (isbn10)"
)
GENRE_RATING_STATS = _with(
    f"SELECT c.canonical_genre, CAST(count(*) AS BIGINT) AS books, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS ratings, "
    f"{_mean('sum(s.t)', 'sum(s.n)')} AS average_score FROM (SELECT DISTINCT isbn10, canonical_genre FROM canon) c "
    "LEFT JOIN book_sums s USING (isbn10) GROUP BY c.canonical_genre"
)
PUBLISHER_RATING_STATS = _with(
    f"SELECT p.publisher_key, p.publisher_name, CAST(count(*) AS BIGINT) AS books, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS ratings, "
    f"{_mean('sum(s.t)', 'sum(s.n)')} AS average_score FROM books b JOIN publishers p USING (publisher_key) "
    "LEFT JOIN book_sums s USING (isbn10) GROUP BY p.publisher_key, p.publisher_name"
)
AUTHOR_RATING_STATS = _with(
    f"SELECT a.author_key, a.author_name, CAST(count(ba.isbn10) AS BIGINT) AS books, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS ratings, "
    f"{_mean('sum(s.t)', 'sum(s.n)')} AS average_score FROM authors a LEFT JOIN book_authors ba USING (author_key) "
    "LEFT JOIN book_sums s ON s.isbn10 = ba.isbn10 GROUP BY a.author_key, a.author_name"
)
READER_RATING_PROFILE = _with(
    f"SELECT d.source_user_id, CAST(count(x.isbn10) AS BIGINT) AS rating_count, "
    "CAST(count(*) FILTER (WHERE x.score >= 4.0) AS BIGINT) AS positive_count, "
    f"{_mean('sum(CAST(x.score * 10 AS BIGINT))', 'count(x.isbn10)')} AS average_score, "
    "min(x.review_time) AS first_review, max(x.review_time) AS last_review "
    "FROM readers d LEFT JOIN ratings x USING (source_user_id) GROUP BY d.source_user_id"
)
METADATA_SOURCE_MIX = _with(
    "SELECT v.metadata_source, CAST(count(b.isbn10) AS BIGINT) AS books FROM "
    "(VALUES ('combined'), ('amazon_metadata'), ('bx_metadata'), ('ratings')) v(metadata_source) "
    "LEFT JOIN books b USING (metadata_source) GROUP BY v.metadata_source"
)
COOCCURRENCE_SCORES = _with("SELECT isbn10, shared_positive_readers, average_candidate_score FROM cooc")
TOP_COOCCURRING_BOOKS = _with(
    "SELECT CAST(row_number() OVER (ORDER BY c.shared_positive_readers DESC, c.average_candidate_score DESC, c.isbn10) AS INTEGER) AS position, "
    "c.isbn10, b.title, c.shared_positive_readers, c.average_candidate_score, "
    "(SELECT string_agg(DISTINCT g.canonical_genre, ', ' ORDER BY g.canonical_genre) FROM canon g WHERE g.isbn10 = c.isbn10) AS canonical_genres "
    "FROM cooc c LEFT JOIN books b USING (isbn10) ORDER BY position LIMIT 10"
)

_ALL_SEEDS = (
    "SELECT seed_isbn10, CAST(row_number() OVER (PARTITION BY seed_isbn10 ORDER BY n DESC, average DESC, isbn10) AS INTEGER) AS position, isbn10, "
    "n AS shared_positive_readers, average AS average_candidate_score FROM (SELECT a.isbn10 AS seed_isbn10, b.isbn10, count(*) AS n, "
    f"{_mean('sum(CAST(b.score * 10 AS BIGINT))', 'count(*)')} AS average FROM ratings a JOIN ratings b ON a.source_user_id = b.source_user_id AND a.isbn10 <> b.isbn10 "
    "WHERE a.score >= 4 AND b.score >= 4 GROUP BY ALL HAVING count(*) >= 5) QUALIFY position <= 10"
)
COOCCURRENCE_ALL_SEEDS = _with(_ALL_SEEDS)
READER_RECOMMENDATIONS = _with(
    "SELECT source_user_id, CAST(row_number() OVER (PARTITION BY source_user_id ORDER BY support DESC, isbn10) AS INTEGER) AS position, isbn10, title, support FROM ("
    f"SELECT r.source_user_id, s.isbn10, CAST(sum(s.shared_positive_readers) AS BIGINT) AS support FROM ratings r JOIN ({_ALL_SEEDS}) s ON r.isbn10 = s.seed_isbn10 "
    "WHERE r.score >= 4 AND NOT EXISTS (SELECT 1 FROM ratings o WHERE o.source_user_id = r.source_user_id AND o.isbn10 = s.isbn10) GROUP BY ALL) "
    "LEFT JOIN books USING (isbn10) QUALIFY position <= 10"
)


RATINGS_RUN_DIFF = f"""
WITH runs AS (
  SELECT ingestion_run_id FROM load_runs WHERE source_name = 'amazon_ratings' AND status = 'loaded'
  ORDER BY ingestion_run_id DESC LIMIT 2),
old_new AS (SELECT min(ingestion_run_id) AS old_run, max(ingestion_run_id) AS new_run FROM runs),
rr AS (SELECT * FROM staged_ratings WHERE ingestion_run_id IN (SELECT ingestion_run_id FROM runs)),
ok AS (
  SELECT staging_rating_id, ingestion_run_id, upper(trim(identifier_raw, ' ')) AS isbn10,
    trim(user_id_raw, ' ') AS source_user_id, CAST(round({_score_text('score_raw')}, 1) AS DECIMAL(2,1)) AS score,
    CASE WHEN NOT {_blank('review_time_raw')} THEN CAST(try_strptime(review_time_raw, '%Y-%m-%d') AS DATE) END AS review_time
  FROM rr
  WHERE {_isbn_issue('identifier_raw')} IS NULL
    AND NOT ({_blank('user_id_raw')} OR length(trim(user_id_raw, ' ')) > 50)
    AND {_score_valid('score_raw')} AND {_date_valid('review_time_raw')}),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_run_id, isbn10, {_ck('source_user_id')}
    ORDER BY review_time DESC NULLS LAST, staging_rating_id DESC) AS rk FROM ok) WHERE rk = 1),
pairs AS (
  SELECT isbn10, min(source_user_id) AS source_user_id,
    max(CASE WHEN ingestion_run_id = (SELECT old_run FROM old_new) THEN score END) AS old_score,
    max(CASE WHEN ingestion_run_id = (SELECT new_run FROM old_new) THEN score END) AS new_score,
    bool_or(ingestion_run_id = (SELECT old_run FROM old_new)) AS in_old,
    bool_or(ingestion_run_id = (SELECT new_run FROM old_new)) AS in_new
  FROM win GROUP BY isbn10, {_ck('source_user_id')})
SELECT isbn10, source_user_id,
  CASE WHEN in_old AND NOT in_new THEN 'removed' WHEN in_new AND NOT in_old THEN 'added' ELSE 'changed' END AS change,
  old_score, new_score
FROM pairs WHERE NOT (in_old AND in_new AND old_score = new_score)
"""

QUARANTINED_RATINGS = _with(
    "SELECT q.staging_rating_id, r.identifier_raw, r.title_raw, r.user_id_raw, r.score_raw, r.review_time_raw, "
    "r.review_summary_raw, r.helpful_yes_raw, r.helpful_total_raw, q.reasons FROM ("
    "SELECT source_record_id AS staging_rating_id, list_sort(list(DISTINCT reason_code)) AS reasons FROM ledger "
    "WHERE source_table = 'stg_amazon_rating' GROUP BY 1 HAVING bool_or(disposition = 'reject_record')) q "
    "JOIN r USING (staging_rating_id)"
)


def _detail_case() -> str:
    from shelfwise.operators.audit import REASON_DETAILS

    whens = " ".join(f"WHEN '{code}' THEN '{text}'" for code, text in REASON_DETAILS.items())
    return f"CASE reason_code {whens} END"


REJECTION_LEDGER_WITH_DETAIL = _with(
    f"SELECT ingestion_run_id, source_table, source_record_id, reason_code, disposition, {_detail_case()} AS reason_detail FROM ledger"
)
STREAM_RATING_AUDIT = _with("SELECT source_record_id, reason_code, disposition FROM r_rule")
STREAM_LATEST_RATINGS = RATING_WINNERS
STREAM_BOOK_RATING_STATS = _with(
    f"SELECT isbn10, CAST(count(*) AS BIGINT) AS rating_count, {_mean('sum(CAST(score * 10 AS BIGINT))', 'count(*)')} AS average_score "
    "FROM winners GROUP BY isbn10"
)
STREAM_MONTHLY_REVIEWS = _with(
    "SELECT CAST(date_trunc('month', review_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews "
    "FROM typed WHERE review_time IS NOT NULL GROUP BY 1"
)
RATING_SERVING_LAYOUTS = _with("SELECT isbn10, source_user_id, score FROM ratings")

QUERIES = {
    "latest_loaded_runs": LATEST_LOADED_RUNS,
    "audit_rating_identifiers": AUDIT_RATING_IDENTIFIERS,
    "audit_bx_identifiers": AUDIT_BX_IDENTIFIERS,
    "audit_user_ids": AUDIT_USER_IDS,
    "audit_scores": AUDIT_SCORES,
    "audit_review_dates": AUDIT_REVIEW_DATES,
    "audit_helpfulness": AUDIT_HELPFULNESS,
    "audit_published_years": AUDIT_PUBLISHED_YEARS,
    "audit_metadata_titles": AUDIT_METADATA_TITLES,
    "typed_ratings": TYPED_RATINGS,
    "rating_winners": RATING_WINNERS,
    "title_identifier_map": TITLE_IDENTIFIER_MAP,
    "link_amazon_titles": LINK_AMAZON_TITLES,
    "modal_titles": MODAL_TITLES,
    "title_conflicts": TITLE_CONFLICTS,
    "best_bx_metadata": BEST_BX_METADATA,
    "best_amazon_metadata": BEST_AMAZON_METADATA,
    "resolve_books": RESOLVE_BOOKS,
    "title_gate_issues": TITLE_GATE_ISSUES,
    "author_tokens": AUTHOR_TOKENS,
    "genre_tokens": GENRE_TOKENS,
    "core_genres": CORE_GENRES,
    "core_publishers": CORE_PUBLISHERS,
    "core_books": CORE_BOOKS,
    "core_readers": CORE_READERS,
    "core_ratings": CORE_RATINGS,
    "core_authors": CORE_AUTHORS,
    "core_book_authors": CORE_BOOK_AUTHORS,
    "core_book_genres": CORE_BOOK_GENRES,
    "rejected_counts": REJECTED_COUNTS,
    "reconcile_ratings": RECONCILE_RATINGS,
    "rejection_profile": REJECTION_PROFILE,
    "field_coverage": FIELD_COVERAGE,
    "relationship_coverage": RELATIONSHIP_COVERAGE,
    "orphan_report": ORPHAN_REPORT,
    "domain_report": DOMAIN_REPORT,
    "book_canonical_genres": BOOK_CANONICAL_GENRES,
    "book_rating_stats": BOOK_RATING_STATS,
    "genre_rating_stats": GENRE_RATING_STATS,
    "publisher_rating_stats": PUBLISHER_RATING_STATS,
    "author_rating_stats": AUTHOR_RATING_STATS,
    "reader_rating_profile": READER_RATING_PROFILE,
    "metadata_source_mix": METADATA_SOURCE_MIX,
    "cooccurrence_scores": COOCCURRENCE_SCORES,
    "top_cooccurring_books": TOP_COOCCURRING_BOOKS,
    "cooccurrence_all_seeds": COOCCURRENCE_ALL_SEEDS,
    "reader_recommendations": READER_RECOMMENDATIONS,
    "ratings_run_diff": RATINGS_RUN_DIFF,
    "quarantined_ratings": QUARANTINED_RATINGS,
    "rejection_ledger": REJECTION_LEDGER_WITH_DETAIL,
    "rating_serving_layouts": RATING_SERVING_LAYOUTS,
}

# Results of the streaming jobs once every row has arrived.
STREAM_QUERIES = {
    "stream_rating_audit": STREAM_RATING_AUDIT,
    "stream_latest_ratings": STREAM_LATEST_RATINGS,
    "stream_book_rating_stats": STREAM_BOOK_RATING_STATS,
    "stream_monthly_reviews": STREAM_MONTHLY_REVIEWS,
}
