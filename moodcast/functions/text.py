"""Text expressions: white space, lexicon tokens, cashtags, score normalisation.

All functions return native Spark Columns, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, carriage
# return, form feed and vertical tab. No-break and zero-width spaces are not
# white space here, so they never split a token.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# Characters stripped from both ends of a lexicon token: . , ! ? : ; ( ) [ ]
# # $ @ and the single and double quote marks.
TOKEN_EDGE_CLASS = "[.,!?:;()\\[\\]#$@'\"]"

# A cashtag: a dollar sign, one to five ASCII letters, and no letter after.
CASHTAG_PATTERN = "\\$([A-Za-z]{1,5})(?![A-Za-z])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: Column | str) -> Column:
    """Unicode lower case of a text column (null stays null)."""
    return F.lower(_col(text))


def has_visible_text(text: Column | str) -> Column:
    """True when the text holds a character other than ASCII white space.

    Null text gives false, so the result can be used directly as a filter.
    """
    t = _col(text)
    return F.coalesce(t.rlike("[^ \\t\\n\\r\\f\\x0B]"), F.lit(False))


def _text_pieces(text: Column | str) -> Column:
    """The lower-cased text split at runs of ASCII white space."""
    return F.split(lower_text(text), ASCII_SPACE_CLASS + "+", -1)


def _without_edges(pieces: Column) -> Column:
    """Pieces without leading and trailing punctuation, empty ones dropped."""
    edge = f"^{TOKEN_EDGE_CLASS}+|{TOKEN_EDGE_CLASS}+$"
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, edge, ""))
    return F.filter(stripped, lambda p: p != "")


def lexicon_tokens(text: Column | str) -> Column:
    """Tokens used for lexicon lookups.

    The text is lower-cased and split at runs of ASCII white space; each piece
    loses leading and trailing punctuation from ``TOKEN_EDGE_CLASS`` and empty
    pieces are dropped. Null text gives null.
    """
    return _without_edges(_text_pieces(text))


def lexicon_token_set(text: Column | str) -> Column:
    """The distinct ``lexicon_tokens`` of a text, sorted; a repeated piece is stripped once."""
    return F.sort_array(F.array_distinct(_without_edges(F.array_distinct(_text_pieces(text)))))


def with_first_marks(tokens: Column | str) -> Column:
    """Each element of an array of tokens as a struct of ``token`` and ``first``.

    ``first`` is true for one of the equal tokens, so exploded tokens can be
    counted per text without carrying the text along. Order is not kept.
    """
    return F.flatten(F.transform(
        F.array(F.array_sort(_col(tokens))), lambda ordered: F.transform(
            ordered, lambda token, i: F.struct(
                token.alias("token"),
                ((i == 0) | (F.get(ordered, i - 1) != token)).alias("first")))))


def cashtag_symbols(text: Column | str) -> Column:
    """Upper-cased symbols of every cashtag in the text, in order, repeats kept."""
    found = F.regexp_extract_all(_col(text), F.lit(CASHTAG_PATTERN), 1)
    return F.transform(found, lambda s: F.upper(s))


def may_hold_cashtag(json_text: Column | str) -> Column:
    """False for JSON text without a dollar sign, plain or escaped, so no string in it has a cashtag."""
    t = _col(json_text)
    return t.contains("$") | t.contains("\\u0024")


def normalise_score(valence_sum: Column | str, alpha: float = 15.0) -> Column:
    """Map a valence sum into [-1, 1] as ``s / sqrt(s * s + alpha)``."""
    s = _col(valence_sum)
    return s / F.sqrt(s * s + F.lit(alpha))
