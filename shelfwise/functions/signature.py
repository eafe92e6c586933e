"""Order-independent content signatures of a table.

A signature is the XOR over rows of CRC-32 of the row's fields joined by the
unit separator U+001F, NULL written ``<null>``.  XOR is commutative, so the value
does not depend on row order or partitioning, and Spark computes it with a
partial aggregate per partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of

FIELD_SEPARATOR = "\u001f"
NULL_TEXT = "<null>"


def row_text(cols: list[Column | str]) -> Column:
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_TEXT)) for c in cols]
    return F.concat_ws(FIELD_SEPARATOR, *parts)


def crc32_signature(cols: list[Column | str]) -> Column:
    """Aggregate expression: XOR of CRC-32 over rows, 0 on an empty table."""
    return F.coalesce(F.bit_xor(F.crc32(F.encode(row_text(cols), "UTF-8"))), F.lit(0)).cast("bigint")
