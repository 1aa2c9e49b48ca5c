"""Text expressions: whitespace handling, normalisation and tokenisation.

Whitespace follows Python's ``str.split()``/``str.strip()`` notion, which is wider than Java's ``\\s``:
tab, line feed, vertical tab, form feed, carriage return, U+001C-U+001F, space, U+0085, U+00A0,
U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters listed above, as the body of a Java regular-expression class.  The Unicode property stands
# for all of them but U+001C-U+001F; Java looks it up at once, but tries the members of a longer list one by one.
WHITESPACE_CHARS = r"\x1C-\x1F\p{IsWhite_Space}"
WHITESPACE = f"[{WHITESPACE_CHARS}]"
# The same characters as a plain string, for trimming without a regular expression.
WHITESPACE_STRING = "".join(
    chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
NOT_WHITESPACE_RUN = f"[^{WHITESPACE_CHARS}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing whitespace (plain ``trim`` only removes spaces).

    A character-set trim scans only the two ends of the string, unlike an anchored regular
    expression, which tries every position.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_STRING))


def normalize_text(c) -> Column:
    """Delete every character that is neither an ASCII letter nor whitespace, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), f"[^A-Za-z{WHITESPACE_CHARS}]", ""))


def tokens(c) -> Column:
    """Array of the whitespace-separated tokens of a string; never contains empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(NOT_WHITESPACE_RUN), 0)


def split_fields(c, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields (no quoting is honoured)."""
    pattern = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    return F.split(_col(c), pattern, -1)


def extract_groups(c, pattern: str, groups: int) -> list[Column]:
    """The capture groups of the first match of a Java regular expression ('' when no match)."""
    return [F.regexp_extract(_col(c), pattern, i) for i in range(1, groups + 1)]
