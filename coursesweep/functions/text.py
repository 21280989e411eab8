"""Text helpers that follow Unicode rather than ASCII rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes only the space character; this strips every Unicode
# white-space character (tabs, newlines, no-break spaces, ...) at both ends.
_EDGE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def strip_space(text: Column) -> Column:
    """The text without leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
