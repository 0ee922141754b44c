"""Id normalization, composite ids and null-aware text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_id(col) -> Column:
    """Cut an id at its first ``.`` (spreadsheet float residue) and trim it.

    Case and leading zeros are kept; blank becomes null.
    """
    return F.nullif(F.trim(F.substring_index(_c(col), ".", 1)), F.lit(""))


def blank_to_null(col) -> Column:
    return F.nullif(F.trim(_c(col)), F.lit(""))


def make_id(*parts, sep: str = "_", slash_to: str | None = None) -> Column:
    """Composite id; with ``slash_to`` every ``/`` inside a part is replaced."""
    cols = [_c(p) for p in parts]
    if slash_to is not None:
        cols = [F.translate(c, "/", slash_to) for c in cols]
    return F.concat_ws(sep, *cols)


def join_non_null(sep: str, *parts) -> Column:
    """Join the non-null parts with ``sep``; null when nothing remains."""
    return F.nullif(F.concat_ws(sep, *[_c(p) for p in parts]), F.lit(""))


def is_number_text(col) -> Column:
    """True when the text parses as a plain decimal number."""
    return _c(col).cast("string").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)
