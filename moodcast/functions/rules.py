"""Keyword rules, polarity labels and the market signal.

The two keyword rules stand in for model predictions in the scoring job.
Each is an ordered list of (class code, keywords); the first entry whose
keywords occur in the lower-cased text as substrings wins, and a text with no
keyword gets the neutral code. Substring matching is deliberate: "badly"
matches "bad", "whatever" matches "hate" and negation is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodcast.functions.text import lower_text

# Class codes used by the keyword rules.
NEGATIVE_CODE = 0.0
POSITIVE_CODE = 1.0
NEUTRAL_CODE = 2.0

# Rule A (stored as nb_prediction): negative keywords first, then positive.
RULE_A: tuple[tuple[float, tuple[str, ...]], ...] = (
    (NEGATIVE_CODE, ("loss", "worst", "hate")),
    (POSITIVE_CODE, ("profit", "growth", "happy")),
)

# Rule B (stored as lr_prediction): negative keywords first, then positive.
RULE_B: tuple[tuple[float, tuple[str, ...]], ...] = (
    (NEGATIVE_CODE, ("loss", "bad")),
    (POSITIVE_CODE, ("profit", "good")),
)

# Weak label used as ground truth when lexicon labels are evaluated: rule A's
# keywords with string labels.
WEAK_LABEL_RULE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("negative", ("hate", "worst", "loss")),
    ("positive", ("happy", "profit", "growth")),
)

# Every keyword either rule looks for.
KEYWORDS: tuple[str, ...] = (
    "loss", "worst", "hate", "profit", "growth", "happy", "bad", "good",
)

CODE_LABELS = {NEGATIVE_CODE: "negative", POSITIVE_CODE: "positive", NEUTRAL_CODE: "neutral"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_any(lowered: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        c = lowered.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def _ordered_rule(text: Column | str, rule, default) -> Column:
    lowered = lower_text(text)
    expr = None
    for value, words in rule:
        cond = _contains_any(lowered, words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    # A null text stays null instead of falling through to the default.
    return F.when(lowered.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(default)))


def keyword_class(text: Column | str, rule=RULE_A) -> Column:
    """Class code (0.0 negative, 1.0 positive, 2.0 neutral) of an ordered keyword rule."""
    return _ordered_rule(text, rule, NEUTRAL_CODE).cast("double")


def weak_label(text: Column | str) -> Column:
    """Keyword-derived reference label: negative, positive or neutral."""
    return _ordered_rule(text, WEAK_LABEL_RULE, "neutral").cast("string")


def rule_code_to_label(code: Column | str) -> Column:
    """Map a rule class code to its label string; other values give null."""
    c = _col(code)
    return (F.when(c == NEGATIVE_CODE, "negative")
            .when(c == POSITIVE_CODE, "positive")
            .when(c == NEUTRAL_CODE, "neutral"))


def polarity(score: Column | str, pos: float = 0.05, neg: float = -0.05) -> Column:
    """Label a compound score: >= pos positive, <= neg negative, else neutral.

    Both bounds are inclusive; a null or NaN score gives null.
    """
    s = _col(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s >= pos, "positive")
            .when(s <= neg, "negative")
            .otherwise("neutral"))


def market_signal(avg_sentiment: Column | str, threshold: float = 0.0) -> Column:
    """bullish when the mean sentiment is above the threshold, else bearish.

    Exactly the threshold is bearish; null or NaN gives null.
    """
    s = _col(avg_sentiment)
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s > threshold, "bullish")
            .otherwise("bearish"))
