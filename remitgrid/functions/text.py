"""Column functions for names and codes, all built from Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not a cased letter (not lower, upper or title case).
# Title case capitalises the first letter of each run of cased letters and
# lower-cases the rest of the run, so "o'neil al-rajhi 1st" becomes
# "O'Neil Al-Rajhi 1St". Spark's initcap alone only starts words after a space
# and would give "O'neil Al-rajhi 1st".
NOT_CASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# One that is no space either: only texts with such a character need more than initcap.
PUNCTUATION = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]"

NOT_AVAILABLE = "Not Available"
MISSING_CODE = "nan"


def title_case(c: Column | str) -> Column:
    """Title-case text run by run; nothing is trimmed and null stays null.

    Names are matched on their title-cased form, so this must agree with the
    stored names letter for letter. A space is put after every character that is
    not a cased letter, so every run of letters starts a word for ``initcap``;
    the inserted spaces (each one right after such a character) are then
    removed. Most names hold only letters and spaces, and go to ``initcap`` as they
    are. All steps are plain expressions inside whole-stage codegen.
    """
    c = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(c, f"({NOT_CASED})", "$1 ")
    pieced = F.regexp_replace(F.initcap(spaced), f"({NOT_CASED}) ", "$1")
    return F.when(c.rlike(PUNCTUATION), pieced).otherwise(F.initcap(c))


# What stands for undecodable bytes, and a code point that no text uses for itself.
REPLACEMENT = "\ufffd"
ESCAPE = "\ufdd0"


def scrub_utf8(c: Column | str) -> Column:
    """Drop what has no UTF-8 encoding (such as lone surrogates); keep all else.

    Valid text is returned unchanged. Otherwise ``make_valid_utf8`` turns invalid byte
    sequences into U+FFFD, which are removed; a U+FFFD that the text held itself is
    written as an escape meanwhile.
    """
    c = F.col(c) if isinstance(c, str) else c

    def put(text: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    escaped = put(c, (ESCAPE, ESCAPE + "0"), (REPLACEMENT, ESCAPE + "1"))
    cleaned = put(F.make_valid_utf8(escaped), (REPLACEMENT, ""), (ESCAPE + "1", REPLACEMENT), (ESCAPE + "0", ESCAPE))
    return F.when(F.is_valid_utf8(c) | c.isNull(), c).otherwise(cleaned)


def code_to_text(c: Column | str) -> Column:
    """A code as documents store it: the text as sent, or ``nan`` when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(MISSING_CODE))


def fill_not_available(c: Column | str) -> Column:
    """The value as text, or ``Not Available`` when missing; empty text is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NOT_AVAILABLE))
