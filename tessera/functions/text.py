"""Java-regex patterns and column predicates for tokens.

Spark evaluates these with java.util.regex, so ``\\p{IsUppercase}`` is the
Unicode Uppercase property (``Ё``, ``É`` and Greek capitals included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: runs of ASCII white space (space, tab, LF, VT, FF, CR); a no-break space does not split.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# A word: the first maximal run of Unicode letters, marks, numbers, '.', '-' or '_' in a piece.
WORD_RUN = "[\\p{L}\\p{M}\\p{N}._-]+"
# Words made only of ASCII letters.
LATIN_WORD = "^[a-zA-Z]+$"
# Short abbreviation candidates: one or two letters or marks, then one dot (др., г., of.).
SHORT_CANDIDATE = "^[\\p{L}\\p{M}]{1,2}\\.$"
# Dotted abbreviation candidates: letter, dot, letter, dot (т.п., U.S.).
DOTTED_CANDIDATE = "^\\p{L}\\.\\p{L}\\.$"
# First character upper case by the Unicode Uppercase property.
UPPER_START = "^\\p{IsUppercase}"
# First character in A-Z or in А-Я (U+0410 to U+042F) only, as the old text job judged capitals.
LEGACY_UPPER_START = "^[A-ZА-Я]"
UPPER_CHAR = "\\p{IsUppercase}"
# The same tokens read straight from the text: at the start of every piece (the
# text's start or after a separator run), skip characters that are neither
# word characters nor separators, then capture the first word run.
TOKEN_IN_TEXT = (
    "(?:^|[ \\t\\n\\x0B\\f\\r]+)[^\\p{L}\\p{M}\\p{N}._ \\t\\n\\x0B\\f\\r-]*([\\p{L}\\p{M}\\p{N}._-]+)"
)
LOWER_OR_TITLE_CHAR = "[\\p{IsLowercase}\\p{Lt}]"


def fold_case(word: Column) -> Column:
    """Lower-case a word code point by code point.

    Java's lower-casing turns a capital sigma that ends a word into the final
    form; mapping it to the ordinary small sigma first keeps every character's
    mapping independent of its neighbours.
    """
    return F.lower(F.translate(word, "Σ", "σ"))


def starts_upper(word: Column) -> Column:
    return word.rlike(UPPER_START)


def starts_upper_legacy(word: Column) -> Column:
    return word.rlike(LEGACY_UPPER_START)


def all_caps(word: Column) -> Column:
    """Has an upper-case character and no lower-case or title-case one."""
    return word.rlike(UPPER_CHAR) & ~word.rlike(LOWER_OR_TITLE_CHAR)


def suitable_short(prev: Column, word: Column) -> Column:
    """A short candidate counts as an abbreviation unless it is all capitals (initials such as
    ``А.``) or the previous word starts with a capital (a name, as in ``Song Li.``)."""
    return ~all_caps(word) & ~F.coalesce(starts_upper(prev), F.lit(False))


def suitable_dotted(word: Column) -> Column:
    """A dotted candidate counts as an abbreviation unless it is all capitals (``U.S.``)."""
    return ~all_caps(word)


def is_latin(word: Column) -> Column:
    return word.rlike(LATIN_WORD)


def is_short_candidate(word: Column) -> Column:
    return word.rlike(SHORT_CANDIDATE)


def is_dotted_candidate(word: Column) -> Column:
    return word.rlike(DOTTED_CANDIDATE)


def pieces(text: Column) -> Column:
    """Split at runs of ASCII white space, keeping a leading empty piece."""
    return F.split(text, ASCII_SPACE_RUN, -1)


def word_of(piece: Column) -> Column:
    """The first word run of a piece, or '' when it has none."""
    return F.regexp_extract(piece, WORD_RUN, 0)


def token_words(text: Column) -> Column:
    """The kept tokens of a text as array<string>, in order, in one regex pass (no positions)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_IN_TEXT), 1)


def token_array(text: Column) -> Column:
    """The kept tokens of a text as array<struct<pos int, word string>>, in order.

    ``pos`` is the piece index before empty pieces are dropped.
    """
    tagged = F.transform(pieces(text), lambda p, i: F.struct(i.alias("pos"), word_of(p).alias("word")))
    return F.filter(tagged, lambda t: t["word"] != F.lit(""))
