"""Accent- and case-insensitive word matching as Spark column expressions.

A word is a maximal run of Unicode letters, marks and digits.  Words compare
in *folded* form: canonical decomposition, combining marks dropped, lower
case.  Spark has no Unicode normalization function, so folding is done with
built-ins: ``translate`` maps every precomposed character to its base
character (the table is derived from the Unicode database at import time),
``regexp_replace`` drops combining marks, and ``lower`` folds case.  Hangul
syllables, which decompose into several letters, are spelled out by their
position in the alphabet, in texts that hold any.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run of Unicode letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MARKS_PATTERN = r"\p{M}+"


def _decomposition_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, marks dropped, is one
    character, paired with that character; characters that fold to nothing
    come last, without a partner, so ``translate`` deletes them."""
    sources, targets, deleted = [], [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            sources.append(ch)
            targets.append(base)
        elif not base:
            deleted.append(ch)
    return "".join(sources + deleted), "".join(targets)


_FOLD_FROM, _FOLD_TO = _decomposition_table()


# Hangul syllables run from the first to the last code point below, by initial, vowel and final letter.
HANGUL_FIRST, HANGUL_LAST, VOWELS, FINALS = 0xAC00, 0xD7A3, 21, 28


def _spell_hangul(col: Column) -> Column:
    """Hangul syllables as the letters of their canonical decomposition."""
    letters = lambda first, count: F.array(*[F.lit(chr(first + i)) for i in range(count)])
    initials, vowels = letters(0x1100, 19), letters(0x1161, VOWELS)
    finals = F.concat(F.array(F.lit("")), letters(0x11A8, FINALS - 1))

    def spelled(char: Column) -> Column:
        at = F.ascii(char) - HANGUL_FIRST
        parts = F.concat(
            F.get(initials, F.floor(at / (VOWELS * FINALS)).cast("int")), F.get(vowels, F.floor(at % (VOWELS * FINALS) / FINALS).cast("int")), F.get(finals, at % FINALS),
        )
        return F.when((at >= 0) & (at <= HANGUL_LAST - HANGUL_FIRST), parts).otherwise(char)

    return F.array_join(F.transform(F.split(col, ""), spelled), "")


def fold(col: Column) -> Column:
    """Decompose, drop combining marks and lower-case."""
    bare = F.translate(col, _FOLD_FROM, _FOLD_TO)
    # Only one branch is computed for a text.
    spelled = F.when(col.rlike(f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]"), _spell_hangul(bare)).otherwise(bare)
    return F.lower(F.regexp_replace(spelled, MARKS_PATTERN, ""))


def fold_text(text: str) -> str:
    """The same folding for a Python string, used for parameters."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).lower()


def words(col: Column) -> Column:
    """Words of a text in order, as written."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def folded_words(col: Column) -> Column:
    """Distinct folded words of a text, in order of first appearance."""
    return F.array_distinct(F.array_remove(words(fold(col)), ""))


def folded_words_of(text: str) -> list[str]:
    """Distinct folded words of a Python string, in order of first appearance."""
    import regex

    out: list[str] = []
    for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", fold_text(text)):
        if w and w not in out:
            out.append(w)
    return out

