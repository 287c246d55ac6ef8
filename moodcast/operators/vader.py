"""Rule-based compound sentiment in the style of VADER, as JVM expressions.

Implements the heuristics of Hutto and Gilbert, "VADER: A Parsimonious
Rule-based Model for Sentiment Analysis of Social Media Text" (ICWSM 2014)
over a word-valence lexicon table:

- capitals: an all-caps rated word in mixed-case text gains ``CAPS_BOOST``;
- degree words: a booster among the three preceding words adds
  ``BOOST`` (damped by 0.95 and 0.9 for the second and third word back);
- negation: a negator among the three preceding words scales by ``NEGATION``;
- phrases: two degree words such as "kind of" act on the word after them, and
  an idiom's valence replaces that of a rated word in it;
- contrast: words before "but" count half, words after it one and a half;
- emphasis: "!" (up to four) and repeated "?" push the sum away from zero;
- normalisation: ``s / sqrt(s * s + 15)``, rounded to four decimals.

Posts are exploded into one row per word with its neighbours; each
heuristic is a generated-code column and the valences are summed back per
post. The lexicon becomes a size-checked constant lookup (see
``LexiconLookup``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.lexicon import lookup_if_small
from moodcast.operators.sizing import broadcast_if_small

BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION = -0.74
NEVER_SO = 1.25
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAIM = 0.292
EXCLAIM_MAX = 4
QUESTION = 0.18
QUESTION_MAX = 0.96
ALPHA = 15.0

# Negation words of the method.
NEGATORS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)

# Degree words that raise intensity.
BOOSTERS_UP = (
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping",
    "flippin", "frackin", "fracking", "fricking", "frickin", "frigging", "friggin", "fully",
    "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly", "hugely",
    "incredible", "incredibly", "intensely", "major", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "total", "totally", "tremendous", "tremendously", "uber", "unbelievably",
    "unusually", "utter", "utterly", "very",
)

# Degree words that lower intensity.
BOOSTERS_DOWN = (
    "almost", "barely", "hardly", "kinda", "kindof", "kind-of",
    "less", "little", "marginal", "marginally", "occasional", "occasionally", "partly",
    "scarce", "scarcely", "slight", "slightly", "somewhat", "sorta", "sortof",
    "sort-of",
)

# Degree phrases of two words, which lower intensity.
PHRASES_DOWN = ("just enough", "kind of", "sort of")

# Idioms and their valences.
IDIOMS = {
    "the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "bus stop": 0.0, "yeah right": -2.0,
    "kiss of death": -1.5, "to die for": 3.0, "beating heart": 3.1, "broken heart": -2.9,
}

# Punctuation stripped from the ends of a word (Python's string.punctuation).
PUNCTUATION_CLASS = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)


def _booster_map() -> Column:
    keys = list(BOOSTERS_UP) + list(BOOSTERS_DOWN)
    vals = [f"{BOOST}D"] * len(BOOSTERS_UP) + [f"{-BOOST}D"] * len(BOOSTERS_DOWN)
    return F.expr(f"map_from_arrays(array({_sql_list(keys)}), array({', '.join(vals)}))")


def _negators() -> Column:
    return F.expr(f"array({_sql_list(NEGATORS)})")


def _is_upper(w: Column) -> Column:
    return (w == F.upper(w)) & (w != F.lower(w))


def words(text: Column) -> Column:
    """White-space separated words, each stripped of edge punctuation unless that
    leaves two characters or fewer (so emoticons survive)."""
    trimmed = F.regexp_replace(text, "^\\s+|\\s+$", "")
    pieces = F.filter(F.split(trimmed, "\\s+", -1), lambda p: p != "")
    edge = f"^{PUNCTUATION_CLASS}+|{PUNCTUATION_CLASS}+$"
    return F.transform(pieces, lambda p: F.when(
        F.length(F.regexp_replace(p, edge, "")) <= 2, p).otherwise(F.regexp_replace(p, edge, "")))


def _shifted(arr: Column, by: int) -> Column:
    """``arr`` shifted right by ``by`` (nulls in front), or left for negative ``by``; same length."""
    n = F.size(arr)
    nulls = F.array_repeat(F.lit(None).cast("string"), abs(by))
    if by > 0:
        return F.slice(F.concat(nulls, arr), 1, n)
    return F.slice(F.concat(arr, nulls), 1 - by, n)


def compound_scores(posts: DataFrame, lexicon: DataFrame, keys: tuple[str, ...],
                    text_col: str = "text") -> DataFrame:
    """``keys`` plus ``n_words`` and ``compound`` (in [-1, 1], 4 decimals) per post.

    Each post becomes one row per word carrying its three preceding words
    and the next one (built by shifting the word array, so a long post is
    not copied once per word). The heuristics are ordinary generated-code
    columns, applied in sequence, and the valences are summed back per post
    with a hash aggregate; when ``posts`` is hash-partitioned by ``keys`` the
    regrouping needs no shuffle. A lexicon too large for a lookup table is
    joined to the words instead.
    """
    lookup = lookup_if_small(lexicon)
    boosters = _booster_map()
    negators = _negators()
    k = list(keys)
    text = F.col(text_col)
    w = words(text)
    n_excl = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    n_ques = F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))
    emphasis = (F.least(n_excl, F.lit(EXCLAIM_MAX)) * EXCLAIM
                + F.when(n_ques > 3, QUESTION_MAX).when(n_ques > 1, n_ques * QUESTION)
                .otherwise(0.0))
    per_post = posts.select(*k, text.isNull().alias("__null"), w.alias("__w"),
                            emphasis.alias("__emph"))
    per_post = per_post.withColumn("__lw", F.transform("__w", lambda x: F.lower(x)))
    n_caps = F.size(F.filter("__w", _is_upper))
    per_post = per_post.select(
        *k, "__null", "__emph", F.size("__w").alias("__n"),
        ((n_caps > 0) & (n_caps < F.size("__w"))).alias("__capdiff"),
        F.array_position("__lw", "but").alias("__but"),
        F.arrays_zip(F.col("__w").alias("w"), F.col("__lw").alias("lw"),
                     _shifted(F.col("__lw"), 1).alias("l1"), _shifted(F.col("__lw"), 2).alias("l2"),
                     _shifted(F.col("__lw"), 3).alias("l3"), _shifted(F.col("__lw"), -1).alias("n1"),
                     _shifted(F.col("__w"), 1).alias("w1"), _shifted(F.col("__w"), 2).alias("w2"),
                     _shifted(F.col("__w"), 3).alias("w3")).alias("__z"))
    t = per_post.select(*k, "__null", "__emph", "__n", "__capdiff", "__but",
                        F.posexplode_outer("__z").alias("i", "z"))
    if lookup:
        valence = {name: lookup.valence(F.col(f"z.{name}")) for name in ("lw", "l1", "l2", "l3")}
    else:
        valence = {name: F.col(f"__valence_{name}") for name in ("lw", "l1", "l2", "l3")}
        for name in valence:
            rated = lexicon.where("valence IS NOT NULL").groupBy("token").agg(F.max("valence").alias(f"__valence_{name}"))
            rated = broadcast_if_small(rated.withColumnRenamed("token", "__token"))
            t = t.join(rated, F.col(f"z.{name}") == F.col("__token"), "left").drop("__token")
    capdiff = F.col("__capdiff")
    lw = F.col("z.lw")
    prev = {1: F.col("z.l1"), 2: F.col("z.l2"), 3: F.col("z.l3")}
    prev_word = {1: F.col("z.w1"), 2: F.col("z.w2"), 3: F.col("z.w3")}

    def negated(x: Column) -> Column:
        return F.coalesce(F.array_contains(negators, x) | x.contains("n't"), F.lit(False))

    # Base valence with capital emphasis; boosters and "kind of" carry none.
    raw = valence["lw"]
    skip = F.try_element_at(boosters, lw).isNotNull() | ((lw == "kind") & (F.col("z.n1") == "of"))
    v = F.when(raw.isNull() | skip, F.lit(0.0)).otherwise(raw)
    caps = _is_upper(F.col("z.w")) & capdiff & (v != 0)
    t = t.withColumn("__v", F.coalesce(F.when(caps, v + F.signum(v) * CAPS_BOOST).otherwise(v),
                                       F.lit(0.0)))
    damp = {1: 1.0, 2: 0.95, 3: 0.9}
    for step in (1, 2, 3):
        v = F.col("__v")
        p = prev[step]
        applies = (F.col("i") >= step) & (v != 0) & valence[f"l{step}"].isNull()
        scalar = F.coalesce(F.try_element_at(boosters, p), F.lit(0.0))
        scalar = F.when(v < 0, -scalar).otherwise(scalar)
        scalar = F.when((scalar != 0) & _is_upper(prev_word[step]) & capdiff,
                        scalar + F.when(v > 0, CAPS_BOOST).otherwise(-CAPS_BOOST)).otherwise(scalar)
        boosted = v + scalar * damp[step]
        if step == 1:
            neg = F.when(negated(p), boosted * NEGATION).otherwise(boosted)
        else:
            between = [prev[m] for m in range(1, step)]
            so_this = F.lit(False)
            doubt = F.lit(False)
            for b in between:
                so_this = so_this | F.coalesce(b.isin("so", "this"), F.lit(False))
                doubt = doubt | F.coalesce(b == "doubt", F.lit(False))
            neg = (F.when((p == "never") & so_this, boosted * NEVER_SO)
                   .when((p == "without") & doubt, boosted)
                   .when(negated(p), boosted * NEGATION)
                   .otherwise(boosted))
        t = t.withColumn("__v", F.when(applies, neg).otherwise(v))
    v = F.col("__v")
    before = F.concat(prev[2], F.lit(" "), prev[1])
    shift = F.when(v > 0, -BOOST).otherwise(BOOST)
    t = t.withColumn("__v", F.when((v != 0) & before.isin(*PHRASES_DOWN), v + shift).otherwise(v))
    v = F.col("__v")
    around = [F.concat(before, F.lit(" "), lw), F.concat(prev[1], F.lit(" "), lw),
              F.concat(lw, F.lit(" "), F.col("z.n1")), F.concat(prev[1], F.lit(" "), lw, F.lit(" "), F.col("z.n1"))]
    idioms = F.create_map(*[F.lit(x) for pair in IDIOMS.items() for x in pair])
    t = t.withColumn("__v", F.when(v != 0, F.coalesce(*[F.try_element_at(idioms, a) for a in around], v))
                     .otherwise(v))
    # "least" before a rated word negates it unless it reads "at least" or "very least".
    v = F.col("__v")
    hit = ((F.col("i") >= 1) & (prev[1] == "least")
           & ~F.coalesce(prev[2].isin("at", "very"), F.lit(False)) & (v != 0))
    t = t.withColumn("__v", F.when(hit, v * NEGATION).otherwise(v))
    v = F.col("__v")
    pos = F.col("i") + 1
    but = F.col("__but")
    t = t.withColumn("__v", F.when(but == 0, v).when(pos < but, v * BUT_BEFORE)
                     .when(pos > but, v * BUT_AFTER).otherwise(v))
    agg = t.groupBy(*k).agg(F.sum("__v").alias("__total"), F.max("__n").alias("n_words"),
                            F.max("__emph").alias("__emph"), F.max("__null").alias("__null"))
    total, emph = F.coalesce(F.col("__total"), F.lit(0.0)), F.col("__emph")
    s_ = F.when(total > 0, total + emph).when(total < 0, total - emph).otherwise(total)
    compound = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s_ / F.sqrt(s_ * s_ + ALPHA))), 4)
    return agg.select(*k, F.when(~F.col("__null"), F.col("n_words")).alias("n_words"),
                      F.when(~F.col("__null"), compound).alias("compound"))
