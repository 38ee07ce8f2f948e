"""Text functions on dump lines and author strings, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c) -> Column:
    """Remove one trailing carriage return, left by a CRLF line ending."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_leading_commas(c) -> Column:
    """Remove every comma at the start of the text, and nothing else."""
    return F.regexp_replace(_col(c), r"^,+", "")


def mask_non_ascii(c) -> Column:
    """Replace each code point above U+007F with one question mark."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "?")


def is_frame_line(c) -> Column:
    """True for the array's bracket lines, exactly "[" or "]" (commas not yet stripped)."""
    return _col(c).isin("[", "]")


def is_blank_line(c) -> Column:
    """True for empty lines and lines made only of space, tab, LF, VT, FF or CR.

    Anchored with ``\\z`` (the very end): Java's ``$`` would also match before a final line
    terminator such as U+2028, counting that character as blank.
    """
    return _col(c).rlike(r"^[ \t\n\x0B\f\r]*\z")


# Hash-delimited spans: a "#", then the fewest characters that are neither "#" nor a line
# terminator (LF, CR, U+0085, U+2028, U+2029), then the next "#".
HASH_SPAN = "#[^#\\n\\r\\x{85}\\x{2028}\\x{2029}]*#"


def clean_author_text(c) -> Column:
    """Scrub an author name or organisation.

    In order: delete each shortest ``#...#`` span scanning left to right, delete every
    backslash, and turn every double quote into a question mark. Null stays null.
    """
    no_spans = F.regexp_replace(_col(c), HASH_SPAN, "")
    no_backslash = F.regexp_replace(no_spans, r"\\", "")
    return F.regexp_replace(no_backslash, '"', "?")
