"""Text column expressions for artist names and titles.

All functions take and return ``Column`` objects built only from Spark's
built-in functions, so they stay inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A disambiguating number such as "(6)" in "Persuader, The (6)".
DISAMBIGUATOR = r"\([0-9]+\)"

# Characters Java's String.trim() removes: every code point at or below U+0020.
_TRIM_CLASS = r"[\x00-\x20]"

# White space stripped around a lookup key: space, tab, CR, LF, VT, FF and NUL.
_KEY_SPACE_CLASS = r"[ \t\r\n\x0B\f\x00]"


@lru_cache(maxsize=1)
def _ascii_residue_table() -> tuple[str, str]:
    """Characters outside ASCII that keep an ASCII character after NFD.

    Built from a rule rather than written out: for every code point above
    U+007F, decompose it (NFD), lower-case it and keep only the ASCII part.
    Where something is left (always a single character, e.g. 'ü' -> 'u',
    'K' (Kelvin sign) -> 'k', '≠' -> '='), map the code point to it.
    Every other non-ASCII character is deleted later by a regex.
    """
    src, dst = [], []
    for cp in range(0x80, 0x2270 + 1):
        ch = chr(cp)
        kept = "".join(
            c for c in unicodedata.normalize("NFD", ch).lower() if ord(c) < 0x80
        )
        if kept:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def normalize_text(col: Column | str) -> Column:
    """Matching form of a name or title.

    Unicode canonical decomposition, lower case, every code point above
    U+007F deleted, then spaces and tabs deleted. Punctuation, digits and
    line breaks stay. Letters without an ASCII decomposition vanish, so a
    Cyrillic title becomes the empty string: different titles in such
    scripts share one key.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _ascii_residue_table()
    folded = F.translate(c, src, dst)
    return F.regexp_replace(F.lower(folded), r"[^\x00-\x7F]|[\t ]", "")


def fold_ascii(col: Column | str) -> Column:
    """Accents decomposed, lower case, every code point above U+007F deleted.

    ``normalize_text`` without the removal of spaces and tabs.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _ascii_residue_table()
    return F.regexp_replace(F.lower(F.translate(c, src, dst)), r"[^\x00-\x7F]", "")


def strip_java_whitespace(col: Column) -> Column:
    """Remove leading and trailing code points at or below U+0020."""
    return F.regexp_replace(col, rf"^{_TRIM_CLASS}+|{_TRIM_CLASS}+\z", "")


def split_disambiguator(col: Column | str) -> tuple[Column, Column]:
    """Split a raw name into (base, number).

    Every ``(digits)`` group is removed from the base, wherever it stands;
    the number is the last such group (with its parentheses), or NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    base = F.regexp_replace(c, DISAMBIGUATOR, "")
    number = F.try_element_at(F.regexp_extract_all(c, F.lit(DISAMBIGUATOR), 0), F.lit(-1))
    return base, number


def display_name(col: Column | str) -> Column:
    """Display form of a raw artist name.

    The name is split at every comma, the pieces reversed, trimmed and
    joined by single spaces; the disambiguating number moves to the end.
    'Persuader, The (6)' gives 'The Persuader (6)' and 'Earth, Wind & Fire'
    gives 'Wind & Fire Earth' (every comma inverts). Trailing empty pieces
    are dropped first, so 'A,' gives 'A'.
    """
    base, number = split_disambiguator(col)
    pieces = F.split(F.regexp_replace(base, r",+\z", ""), ",")
    joined = F.array_join(
        F.transform(F.reverse(pieces), lambda p: strip_java_whitespace(p)), " "
    )
    return F.when(number.isNull(), joined).otherwise(F.concat(joined, F.lit(" "), number))


def lookup_key(col: Column | str) -> Column:
    """Case-insensitive dictionary key of a name.

    Outer white space removed, then lower-cased with full Unicode case
    mapping. Unlike ``normalize_text`` it keeps accents, inner spaces and
    punctuation, so 'Rüter' and 'Ruter' are different keys.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, rf"^{_KEY_SPACE_CLASS}+|{_KEY_SPACE_CLASS}+\z", "")
    return F.lower(stripped)


def flatten_line_breaks(col: Column) -> Column:
    """Replace each tab, carriage return or line feed with one space.

    Used on text written to tab-separated files so that every line keeps
    its field count.
    """
    return F.translate(col, "\t\r\n", "   ")
