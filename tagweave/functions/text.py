"""Text helpers: spec lines, search text and term matching."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, carriage returns included (Spark's trim
# only removes spaces).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_edges(col: Column) -> Column:
    """Remove white space of any kind from both ends of a string."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def spec_entries(rule: Column) -> Column:
    """Parse a ``key=value`` spec into an array of ``struct(k, v)``.

    The text is split at line feeds, every line is stripped, blank lines and
    lines without ``=`` are skipped, the key is the text before the first
    ``=`` and the value everything after it, further ``=`` included.
    """
    lines = F.transform(F.split(rule, "\n"), strip_edges)
    kept = F.filter(lines, lambda line: F.instr(line, "=") > 0)
    return F.transform(
        kept,
        lambda line: F.struct(
            F.substring_index(line, "=", 1).alias("k"),
            line.substr(F.instr(line, "=") + 1, F.lit(1 << 30)).alias("v"),
        ),
    )


def spec_value(entries: Column, key: str) -> Column:
    """Value of ``key`` in parsed spec entries; the last repeat wins."""
    matches = F.filter(entries, lambda e: e["k"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["v"]


def search_text(cols: Sequence[str | Column]) -> Column:
    """Join columns with single spaces, skipping nulls and keeping empties."""
    return F.concat_ws(" ", *cols)


def contains_all_terms(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` contains every term, ignoring letter case.

    Both sides are lower-cased with Unicode rules; other characters, accents
    included, must match exactly.  No terms means every row matches.
    """
    lowered = F.lower(text)
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.coalesce(F.instr(lowered, F.lower(F.lit(term))) > 0, F.lit(False))
    return cond


def split_terms(query: str) -> list[str]:
    """Split a search query at runs of white space."""
    return query.split()


def integer_text(col: Column) -> Column:
    """A whole number written in decimal digits, as BIGINT; null otherwise.

    Empty strings, fractions, exponents and values outside BIGINT give null.
    """
    return F.when(col.rlike(r"\A[+-]?[0-9]+\z"), col.try_cast("bigint"))
