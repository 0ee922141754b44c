"""Data-quality grades.

Grades are letters compared alphabetically: A < B < C < D < E, and the
"worst" of several is the maximum. E (could not be assessed) therefore sorts
after C and D; a stretch graded E can still count as valid in statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def worst(a, b) -> Column:
    """The later-sorting of two grades; null when either is null."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("string")).otherwise(F.greatest(a, b))


def ladder(difference, limit_a, limit_b) -> Column:
    """E for a null difference; A below the first limit; B below the second; else C.

    Limits are strict. A null limit never passes its test.
    """
    d = _c(difference)
    return (F.when(d.isNull(), F.lit("E"))
            .when(d < _c(limit_a), F.lit("A"))
            .when(d < _c(limit_b), F.lit("B"))
            .otherwise(F.lit("C")))


def combine_audit_check(audit_grade, check_grade) -> Column:
    """Final grade from the spread audit and check grades (null counts as E).

    Either C gives C; else either B gives B; both A gives A; both E gives E;
    A with E gives B.
    """
    a = F.coalesce(_c(audit_grade), F.lit("E"))
    c = F.coalesce(_c(check_grade), F.lit("E"))
    return (F.when((a == "C") | (c == "C"), F.lit("C"))
            .when((a == "B") | (c == "B"), F.lit("B"))
            .when((a == "A") & (c == "A"), F.lit("A"))
            .when((a == "E") & (c == "E"), F.lit("E"))
            .otherwise(F.lit("B")))


def apply_submitted(final_grade, submitted) -> Column:
    """A submitted B, C or D replaces a non-null final grade that sorts before it."""
    g, s = _c(final_grade), _c(submitted)
    return F.when(s.isin("B", "C", "D") & g.isNotNull() & (s > g), s).otherwise(g)


def is_valid_grade(grade) -> Column:
    """Valid for statistics: graded and neither C nor D (E counts as valid)."""
    g = _c(grade)
    return g.isNotNull() & ~g.isin("C", "D")


def valid_value(value, grade) -> Column:
    return F.when(is_valid_grade(grade), _c(value))
