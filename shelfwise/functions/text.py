"""Text and array helpers over catalogue fields (higher-order functions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def custom_split(c: Column | str, sep: str = ";") -> Column:
    """Split on ``sep``, trim and lower-case each piece, drop empty pieces.

    A NULL input gives an empty list.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), _regex_literal(sep))
    cleaned = F.transform(pieces, lambda p: F.lower(F.trim(p)))
    return F.filter(cleaned, lambda p: F.length(p) > 0)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


def keyword_text(subjects: Column | str, sep: str = ";") -> Column:
    """All Keywords heading texts of a Subjects list joined with ``sep``, with ','
    and ':' read as ';'. NULL when the list has no Keywords entry."""
    kw = F.filter(_col(subjects), lambda s: s["SubjectSchemeIdentifier"] == "Keywords")
    headings = F.flatten(
        F.transform(kw, lambda s: F.coalesce(s["SubjectHeadingText"], F.array().cast("array<string>")))
    )
    joined = F.translate(F.array_join(headings, sep), ",:", ";;")
    return F.when(F.size(kw) > 0, joined)


def subject_codes(subjects: Column | str, scheme: str) -> Column:
    """Non-NULL SubjectCode values of one scheme, list order, repeats kept.

    A NULL Subjects list gives an empty list.
    """
    of_scheme = F.filter(
        F.coalesce(_col(subjects), F.array()),
        lambda s: (s["SubjectSchemeIdentifier"] == scheme) & s["SubjectCode"].isNotNull(),
    )
    return F.transform(of_scheme, lambda s: s["SubjectCode"])


def top_level(codes: Column, n: int) -> Column:
    """Distinct first-``n``-character prefixes, in first-seen order."""
    return F.array_distinct(F.transform(codes, lambda x: F.substring(x, 1, n)))


def first_element(c: Column) -> Column:
    """Element 0 of a list, NULL for a NULL or empty list."""
    return F.get(c, 0)
