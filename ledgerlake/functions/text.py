"""Text matching rules: Unicode trimming, case folding and regex search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags for item search: case-insensitive with Unicode case
# folding and Unicode character classes, one character to one character.
SEARCH_FLAGS = "(?iU)"

# Leading or trailing Unicode whitespace (spaces, tabs, no-break and
# ideographic spaces, line breaks).
_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_unicode_space(col) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(col), _OUTER_SPACE, "")


def normal_name(col) -> Column:
    """Matching form of a category name: outer whitespace off, lower case."""
    return F.lower(strip_unicode_space(col))


def search_pattern(term) -> Column:
    """The Java pattern used to search items for ``term``."""
    return F.concat(F.lit(SEARCH_FLAGS), _col(term))


def pattern_is_valid(term) -> Column:
    """True when ``term`` compiles as a search pattern, false when it does
    not, null for a null term. Runs ``Pattern.compile`` on the executors."""
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"),
        search_pattern(term))
    return F.when(_col(term).isNull(), F.lit(None).cast("boolean")).otherwise(
        compiled.isNotNull())


def item_matches(item, term) -> Column:
    """Case-insensitive regex search of ``term`` anywhere in ``item``.

    A null item never matches. The caller guards invalid patterns with
    :func:`pattern_is_valid` when the term varies per row.
    """
    pattern = F.lit(SEARCH_FLAGS + term) if isinstance(term, str) else search_pattern(term)
    return F.coalesce(F.regexp_like(_col(item), pattern), F.lit(False))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
