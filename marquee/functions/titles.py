"""Column expressions that split a catalogue title into a clean title and a debut year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title ends in " (year)"; the greedy first group means only the last
# bracket counts. The bracket may hold digits, spaces and '-' (year ranges).
TITLE_YEAR_PATTERN = r"^(.*) \(([0-9 \-]*)\)$"

# White space at either end, by the Unicode White_Space property (tabs and
# no-break spaces included, which plain trim() leaves in place).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def strip_edges(col: Column) -> Column:
    """Remove every Unicode white-space character from both ends."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def has_year_bracket(stripped: Column) -> Column:
    """True when the stripped title ends in a bracket the year pattern accepts."""
    return stripped.rlike(TITLE_YEAR_PATTERN)


def year_text(stripped: Column) -> Column:
    """Raw bracket text of a matching title (null when the pattern fails)."""
    return F.when(has_year_bracket(stripped), F.regexp_extract(stripped, TITLE_YEAR_PATTERN, 2))


def clean_title(raw: Column) -> Column:
    """Title without its trailing year bracket; the stripped text when there is none."""
    stripped = strip_edges(raw)
    return F.when(
        has_year_bracket(stripped), F.regexp_extract(stripped, TITLE_YEAR_PATTERN, 1)
    ).otherwise(stripped)


def debut_year(raw: Column) -> Column:
    """Year of first release: a range such as 2005-2008 or 2007- gives its first year."""
    text = year_text(strip_edges(raw))
    first = F.when(F.length(text) > 4, F.substring_index(text, "-", 1)).otherwise(text)
    return F.trim(first).try_cast("int")
