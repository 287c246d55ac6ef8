"""Lexicon scoring: summed word valences normalised into [-1, 1].

Three execution paths give the same result:

- ``literal`` (default for a lexicon of bounded size): the lexicon is read
  once, its size is checked, and it becomes a constant hash table inside the
  plan, an array of small maps indexed by ``pmod(hash(token), n_buckets)``.
  Each post is scored inside its own row with higher-order functions, so the
  job is a single narrow stage with no shuffle at any data size.
- ``join``: tokens are exploded and joined to the lexicon (broadcast only
  under the size bound, a shuffle join beyond it), then summed back per post.
  This handles a lexicon too large to embed, at the price of one shuffle.
- ``keyed_scores``: the join path without joining back, for posts already
  hash-partitioned by their key (as after removing repeated deliveries): no
  shuffle at all, and every operator is generated code, whereas the
  higher-order functions of the literal path are interpreted per token.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import lexicon_tokens, normalise_score, with_first_marks
from moodcast.operators.sizing import broadcast_if_small

# Largest lexicon embedded in the plan; a larger one is joined instead.
MAX_LITERAL_ENTRIES = 50_000
# Largest lexicon broadcast to every task in the join strategy.
MAX_BROADCAST_ENTRIES = 2_000_000


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bucket_count(n: int) -> int:
    b = 1
    while b * 2 <= max(1, n // 2):
        b *= 2
    return b


class LexiconLookup:
    """A size-checked lexicon turned into a constant hash table expression."""

    def __init__(self, lexicon: DataFrame, max_entries: int = MAX_LITERAL_ENTRIES):
        n = lexicon.limit(max_entries + 1).count()
        if n > max_entries:
            raise ValueError(f"lexicon has more than {max_entries} entries; use the join strategy")
        self.n_entries = n
        self.n_buckets = _bucket_count(n)
        rows = (lexicon.select("token", "valence",
                               F.pmod(F.hash("token"), F.lit(self.n_buckets)).alias("b"))
                .where(F.col("token").isNotNull() & F.col("valence").isNotNull())
                .collect())
        buckets: dict[int, dict[str, float]] = defaultdict(dict)
        for r in rows:
            buckets[r["b"]][r["token"]] = float(r["valence"])
        maps = []
        for b in range(self.n_buckets):
            entries = buckets.get(b, {})
            if entries:
                keys = ", ".join(_sql_string(k) for k in entries)
                vals = ", ".join(repr(v) + "D" for v in entries.values())
                maps.append(f"map_from_arrays(array({keys}), array({vals}))")
            else:
                maps.append("cast(map() as map<string, double>)")
        self._table_sql = f"array({', '.join(maps)})"

    def valence(self, token: Column) -> Column:
        """Valence of one token, null when the lexicon does not rate it."""
        table = F.expr(self._table_sql)
        bucket = F.pmod(F.hash(token), F.lit(self.n_buckets)) + 1
        return F.try_element_at(F.element_at(table, bucket), token)


def lookup_if_small(lexicon: DataFrame) -> LexiconLookup | None:
    """A lookup table, or None for a lexicon too large for one, which has to be joined."""
    small = lexicon.limit(MAX_LITERAL_ENTRIES + 1).count() <= MAX_LITERAL_ENTRIES
    return LexiconLookup(lexicon) if small else None


def score_columns(text: Column, lookup: LexiconLookup) -> dict[str, Column]:
    """n_tokens, n_rated, valence_sum and score of a text, computed inside its row.

    The score is normalised as the last step of its own sum, so each text is
    split and looked up once for it. A text without rated words sums to 0,
    which normalises to 0; a null text has no score.
    """
    tokens = lexicon_tokens(text)
    rated = F.filter(F.transform(tokens, lookup.valence), lambda v: v.isNotNull())

    def add(total: Column, valence: Column) -> Column:
        return total + valence

    return {
        "n_tokens": F.size(tokens).cast("bigint"),
        "n_rated": F.size(rated).cast("bigint"),
        "valence_sum": F.aggregate(rated, F.lit(0.0), add),
        "score": F.aggregate(rated, F.lit(0.0), add, lambda total: normalise_score(total)),
    }


def lexicon_scores(posts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                   key_cols: tuple[str, ...] = ("partition", "offset"),
                   strategy: str = "auto") -> DataFrame:
    """Add n_tokens, n_rated, valence_sum and score to every post.

    ``key_cols`` must identify a post; the join strategy sums per key.
    """
    if strategy == "auto":
        n = lexicon.limit(MAX_LITERAL_ENTRIES + 1).count()
        strategy = "literal" if n <= MAX_LITERAL_ENTRIES else "join"
    if strategy == "literal":
        lookup = LexiconLookup(lexicon)
        return posts.withColumns(score_columns(F.col(text_col), lookup))
    return _join_scores(posts, lexicon, text_col, key_cols)


def _join_scores(posts: DataFrame, lexicon: DataFrame, text_col: str,
                 key_cols: tuple[str, ...]) -> DataFrame:
    lex = lexicon.select(F.col("token").alias("__tok"), F.col("valence").alias("__val"))
    if lexicon.limit(MAX_BROADCAST_ENTRIES + 1).count() <= MAX_BROADCAST_ENTRIES:
        lex = F.broadcast(lex)
    keys = list(key_cols)
    tokens = posts.select(*keys, F.explode(lexicon_tokens(F.col(text_col))).alias("__tok"))
    sums = (tokens.join(lex, "__tok")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rated"), F.sum("__val").alias("valence_sum")))
    out = posts.join(sums, keys, "left")
    text = F.col(text_col)
    n_rated = F.when(text.isNotNull(), F.coalesce("n_rated", F.lit(0)).cast("bigint"))
    vsum = F.when(text.isNotNull(), F.coalesce("valence_sum", F.lit(0.0)))
    return out.withColumns({
        "n_tokens": F.size(lexicon_tokens(text)).cast("bigint"),
        "n_rated": n_rated,
        "valence_sum": vsum,
        "score": F.when(text.isNull(), F.lit(None).cast("double"))
                  .when(n_rated == 0, F.lit(0.0))
                  .otherwise(normalise_score(vsum)),
    })


def keyed_scores(posts: DataFrame, lexicon: DataFrame, keys: tuple[str, ...],
                 text_col: str = "text") -> DataFrame:
    """``keys`` plus n_tokens, n_rated, valence_sum and score, one row per post.

    Tokens are exploded (keeping posts without tokens), joined to the
    lexicon, and summed back per post with a hash aggregate; every step is
    generated code. When ``posts`` is already hash-partitioned by ``keys``
    (as after removing repeated deliveries) the regrouping needs no shuffle.
    The lexicon is broadcast only under a checked size bound.
    """
    lex = lexicon.select(F.col("token").alias("__tok"), F.col("valence").alias("__val"))
    if lexicon.limit(MAX_BROADCAST_ENTRIES + 1).count() <= MAX_BROADCAST_ENTRIES:
        lex = F.broadcast(lex)
    k = list(keys)
    tokens = posts.select(*k, F.explode_outer(lexicon_tokens(F.col(text_col))).alias("__tok"))
    sums = (tokens.join(lex, "__tok", "left")
            .groupBy(*k)
            .agg(F.count("__tok").alias("n_tokens"), F.count("__val").alias("n_rated"),
                 F.coalesce(F.sum("__val"), F.lit(0.0)).alias("valence_sum")))
    return sums.withColumn("score", F.when(F.col("n_rated") == 0, F.lit(0.0))
                           .otherwise(normalise_score("valence_sum")))


def coverage(posts: DataFrame, lexicon: DataFrame, text_col: str = "text",
             keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Share of posts and token occurrences the lexicon rates, as one row."""
    scored = keyed_scores(posts, lexicon, keys, text_col)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("n_rated") > 0).alias("n_posts_rated"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).cast("bigint").alias("n_rated_tokens"))
    return agg.withColumn("share_posts_rated",
                          F.try_divide(F.col("n_posts_rated"), F.col("n_posts")).cast("double"))


def count_tokens(posts: DataFrame, tokens: Column, keep: Column | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences and posts per token (and per ``by`` columns).

    One occurrence of each token in a post is marked and counts toward
    ``n_posts``, so no per-post regrouping is needed. The aggregation
    combines map-side.
    """
    exploded = posts.select(*by, F.inline(with_first_marks(tokens)))
    if keep is not None:
        exploded = exploded.where(keep)
    return exploded.groupBy(*by, "token").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if("first").alias("n_posts"))


def unrated_token_counts(posts: DataFrame, lexicon: DataFrame, top: int = 100,
                         text_col: str = "text") -> DataFrame:
    """The ``top`` most frequent tokens the lexicon does not rate, ranked."""
    rated = lexicon.where(F.col("valence").isNotNull()).select("token")
    counts = (count_tokens(posts, lexicon_tokens(F.col(text_col)))
              .join(broadcast_if_small(rated), "token", "left_anti"))
    order = [F.desc("n_occurrences"), F.asc("token")]
    top_rows = counts.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "token",
                           "n_occurrences", "n_posts")
