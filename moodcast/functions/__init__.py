"""Column expressions shared by batch and streaming jobs."""

from moodcast.functions.rules import (
    KEYWORDS,
    RULE_A,
    RULE_B,
    WEAK_LABEL_RULE,
    keyword_class,
    market_signal,
    polarity,
    rule_code_to_label,
    weak_label,
)
from moodcast.functions.text import (
    ASCII_SPACE_CLASS,
    cashtag_symbols,
    has_visible_text,
    lexicon_tokens,
    lower_text,
    normalise_score,
)

__all__ = [
    "ASCII_SPACE_CLASS",
    "KEYWORDS",
    "RULE_A",
    "RULE_B",
    "WEAK_LABEL_RULE",
    "cashtag_symbols",
    "has_visible_text",
    "keyword_class",
    "lexicon_tokens",
    "lower_text",
    "market_signal",
    "normalise_score",
    "polarity",
    "rule_code_to_label",
    "weak_label",
]
