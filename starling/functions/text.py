"""Text column expressions, all evaluated inside the JVM.

Word characters are spelled out as Unicode letters, Unicode digits and the
underscore, because ``\\w`` is ASCII-only in Java regular expressions by
default while the text is multilingual.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"

# Characters that are neither word characters nor white space.
_NON_WORD_NON_SPACE = r"(?U)[^\p{L}\p{N}_\s]"

# Runs of two or more word characters: the terms counted by TF-IDF and the
# bag of words.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Review tokeniser, tried left to right at each non-space position:
# links, @handles, #hashtags, words with apostrophe contractions, runs of two
# or more dots, then any other single code point.
REVIEW_TOKEN_PATTERN = (
    r"(?U)https?://\S+"
    r"|@[\p{L}\p{N}_]+"
    r"|#[\p{L}\p{N}_]+"
    r"|[\p{L}\p{N}_]+(?:['’][\p{L}\p{N}_]+)*"
    r"|\.{2,}"
    r"|\S"
)

# A single code point that is neither a word character nor white space.
_SINGLE_PUNCTUATION = r"(?U)^[^\p{L}\p{N}_\s]$"


def normalise(text: Column) -> Column:
    """Replace punctuation and line breaks with spaces, then lower-case.

    Each code point that is not a letter, digit, underscore or white space
    becomes one space; each line feed or carriage return becomes one space.
    Nothing is trimmed or collapsed. Null stays null.
    """
    cleaned = F.regexp_replace(text, _NON_WORD_NON_SPACE, " ")
    cleaned = F.translate(cleaned, "\r\n", "  ")
    return F.lower(cleaned)


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters, in order; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def review_tokens(text: Column) -> Column:
    """Words, contractions, links, handles, hashtags and punctuation marks."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(REVIEW_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def drop_single_punctuation(tokens: Column) -> Column:
    """Remove tokens that are exactly one non-word, non-space code point."""
    return F.filter(tokens, lambda t: ~t.rlike(_SINGLE_PUNCTUATION))


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0))


def contains_any(text: Column, needles) -> Column:
    """True when ``text`` holds any needle as a case-sensitive substring.

    Null text gives false.
    """
    hit = F.lit(False)
    for needle in needles:
        hit = hit | F.coalesce(text.contains(needle), F.lit(False))
    return hit
