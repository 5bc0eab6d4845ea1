"""Column expressions for cleaning and tokenising text.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark SQL expressions, so cleaning stays inside whole-stage code generation and
never leaves the JVM. The regular expressions are written so that Spark (Java
regex) and DuckDB (RE2) give the same output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set, written as the body of a character class:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000. Java's \s and RE2's \s both miss some of these.
WS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Emoji as the cleaner defines them: U+200D, U+231A, U+23CF, U+23E9 and every
# code point from U+24C2 upward (the published ranges merge into that span).
EMOJI_PATTERN = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+"
# A web address: http://, https:// or www. (case-sensitive) up to white space.
URL_PATTERN = rf"(?:https?://|www\.)[^{WS}]+"
# The shortest '<' ... '>' span without a line feed; a carriage return may occur.
TAG_PATTERN = r"<[^>\n]*>"
# Anything that is neither an ASCII letter nor white space. Ranges that say what
# matches are several times as fast in Java as a class that says what doesn't.
NON_LETTER_PATTERN = (
    r"[\x00-\x08\x0e-\x1b\x21-\x40\x5b-\x60\x7b-\x{84}\x{86}-\x{9f}\x{a1}-\x{167f}\x{1681}-\x{1fff}"
    r"\x{200b}-\x{2027}\x{202a}-\x{202e}\x{2030}-\x{205e}\x{2060}-\x{2fff}\x{3001}-\x{10ffff}]+")
WS_RUN_PATTERN = rf"[{WS}]+"
NON_WS_PATTERN = rf"[^{WS}]"

# Words the word tokenizer splits after their third letter.
SPLIT_AFTER_THIRD = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]


def strip_emoji(c: Column) -> Column:
    return F.regexp_replace(c, EMOJI_PATTERN, "")


def strip_urls(c: Column) -> Column:
    return F.regexp_replace(c, URL_PATTERN, "")


def strip_html(c: Column) -> Column:
    return F.regexp_replace(c, TAG_PATTERN, "")


def keep_letters(c: Column) -> Column:
    return F.regexp_replace(c, NON_LETTER_PATTERN, "")


def normalize_whitespace(c: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends.

    After the collapse the only white space left is U+0020, so ``trim`` (which
    strips spaces only) removes exactly the leading and trailing runs.
    """
    return F.trim(F.regexp_replace(c, WS_RUN_PATTERN, " "))


def is_nonblank(c: Column) -> Column:
    """True when the text holds a character outside Unicode white space."""
    return F.coalesce(c.rlike(NON_WS_PATTERN), F.lit(False))


def split_whitespace(c: Column) -> Column:
    """Split on runs of white space, dropping empty pieces; null gives []."""
    parts = F.split(F.coalesce(c, F.lit("")), WS_RUN_PATTERN)
    return F.filter(parts, lambda w: w != "")


def split_contractions(words: Column) -> Column:
    """Split cannot, gimme, gonna, gotta, lemme, wanna after the third letter."""
    return F.flatten(
        F.transform(
            words,
            lambda w: F.when(
                w.isin(SPLIT_AFTER_THIRD),
                F.array(F.substring(w, 1, 3), F.substring(w, 4, 1 << 20)),
            ).otherwise(F.array(w)),
        )
    )


def tokenize_words(c: Column) -> Column:
    """Lower-case, split on white space and split the six contractions."""
    return split_contractions(split_whitespace(F.lower(c)))


def clean_surface(c: Column) -> Column:
    """The character-level part of cleaning, ending in lower case.

    Null becomes ''. Order matters: emoji, addresses, tags, non-letters, white
    space, then lower-casing. Deletions insert no space, so words may fuse.
    """
    c = F.coalesce(c, F.lit(""))
    c = strip_emoji(c)
    c = strip_urls(c)
    c = strip_html(c)
    c = keep_letters(c)
    c = normalize_whitespace(c)
    return F.lower(c)


def clean_tokens(c: Column) -> Column:
    """Cleaned words before lemmas and stop words: a space split of clean_surface."""
    surface = clean_surface(c)
    return split_contractions(F.filter(F.split(surface, " "), lambda w: w != ""))


def space_split_count(c: Column) -> Column:
    """Pieces when splitting on the single character ' ' ('' has one piece)."""
    return F.size(F.split(c, " ", -1))


def code_points(c: Column) -> Column:
    return F.length(c)
