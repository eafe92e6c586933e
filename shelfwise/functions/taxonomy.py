"""The fixed genre taxonomy: free-text genre labels to canonical classes.

A label takes the first class, in the order below, one of whose substrings it
contains, compared ignoring case and accents; labels matching none are
``other``.  The order is part of the meaning: ``nonfiction`` lands in
``fiction``, ``historical fiction`` in ``history`` and ``nineteenth century``
in ``young-adult`` (it contains "teen").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import ci, col_of

# Canonical classes in match order, each with the substrings that select it.
GENRE_CLASSES: list[tuple[str, tuple[str, ...]]] = [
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
DEFAULT_CLASS = "other"


def canonical_genre(label: Column | str, classes=GENRE_CLASSES, default: str = DEFAULT_CLASS) -> Column:
    """First matching class of ``label`` as one CASE expression."""
    key = ci(col_of(label))
    expr = None
    for name, subs in classes:
        cond = None
        for s in subs:
            hit = key.contains(F.lit(s))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))
