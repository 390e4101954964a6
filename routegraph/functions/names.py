"""Station names: the station key used for merging and the display label.

A station key removes every bracketed tag (``[Conn: Teal line]``), turns each
run of white space into one space, trims and lower-cases.  The label is the
same text before lower-casing.  Only square brackets are tags: parentheses
and unbracketed ``Conn:`` text stay part of the name, and no Unicode
normalisation is applied, so composed and decomposed accents stay apart.

The expressions avoid regular expressions on the common path: tags are
removed only from names containing '[', white space is mapped to spaces by
character translation, and runs of spaces are collapsed only where two
spaces meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000 to U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# A tag: '[' up to the nearest following ']', not crossing a line feed.
# Tags do not nest, so 'a[x[y]z]b' loses '[x[y]' and keeps 'az]b'.
TAG_PATTERN = r"\[[^\]\n]*\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(name: Column | str) -> Column:
    """Display label: tags removed, white space collapsed and trimmed."""
    col = _col(name)
    untagged = F.when(F.instr(col, "[") > 0, F.regexp_replace(col, TAG_PATTERN, "")).otherwise(col)
    spaced = F.translate(untagged, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    collapsed = F.when(
        F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")
    ).otherwise(spaced)
    return F.trim(collapsed)


def station_key(name: Column | str) -> Column:
    """Station key: the clean label in lower case; null stays null."""
    return F.lower(clean_label(name))
