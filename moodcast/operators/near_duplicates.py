"""Near-duplicate text clusters by word-set Jaccard similarity.

Two texts are linked when the Jaccard similarity of their word sets is at
least a threshold ``t``; clusters are connected components of the links.
The similarity join is exact and runs as ordinary joins:

1. Texts with the same word set are one node (Jaccard 1), which collapses
   templated copies before any pairing.
2. Short sets, which most posts have, meet at the subsets that they share. Two
   sets are similar exactly if they share a subset of a size that follows from
   theirs, so each set lists its few subsets that are large enough, and all
   that meet at one are linked to the smallest of them. The work is in
   proportion to the number of sets, however many are similar.
3. Pairs with a longer set come from prefix filtering: with tokens ordered
   rarest first, two sets with Jaccard >= t must share a token among the first
   ``n - ceil(t n) + 1`` of each (Bayardo et al., WWW 2007; Vernica et al.,
   SIGMOD 2010). Candidate pairs come from an equi-join on (prefix token, class
   of length), where each set only asks for the few classes that hold partners
   of a fitting length. The positional filter (Xiao et al., WWW 2008) drops
   pairs that cannot reach the needed overlap from the shared token's
   positions. Rare-first ordering keeps prefix groups small, and a group that
   is still too large meets on one more token, level after level, which is
   exact while its pairs must share that many tokens. Prefix rows hold ids and
   positions only. The distinct candidate pairs fetch their word sets and are
   verified with exact integer arithmetic.
4. Components of the links take a number of rounds that grows with the
   logarithm of the longest chain.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, count
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.text import lexicon_token_set
from moodcast.operators.components import connected_components
from moodcast.operators.once import with_columns_once
from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

SET_KEY = ["hash", "other_hash"]
MAX_SUBSETS = 128  # that a short set may list
MAX_GROUP = 5_000  # long sets that are paired directly; splitting smaller groups costs more than their pairs


def _share(t: Fraction, n):
    """The smallest whole number that is at least ``t`` times ``n``."""
    return F.floor((F.lit(t.numerator) * n + F.lit(t.denominator - 1)) / F.lit(t.denominator)).cast("int")


def _length_class(n):
    """Classes of set sizes, each about a quarter wider than the last."""
    return F.floor(F.log(n) / F.log(F.lit(1.25))).cast("int")


def word_sets(texts: DataFrame) -> DataFrame:
    """text, n_docs and its sorted distinct word set, for texts with a non-empty set."""
    items = (texts.where(F.col("text").isNotNull()).groupBy("text")
             .agg(F.count(F.lit(1)).alias("n_docs")))
    return with_columns_once(items, ["text", "n_docs"], {"wset": lexicon_token_set("text")}).where(F.size("wset") > 0)


def _keyed(sets: DataFrame, words: str) -> DataFrame:
    """``sets`` with SET_KEY, two hashes that tell the sorted word sets in ``words`` apart."""
    return sets.withColumns({"hash": F.xxhash64(words), "other_hash": F.xxhash64(F.lit(1), words)})


def longest_short_set(t: Fraction, max_subsets: int = MAX_SUBSETS) -> int:
    """Up to this size, a set has at most ``max_subsets`` subsets of ``t`` times its size or more."""
    return next(n for n in count(1) if sum(comb(n, k) for k in range(ceil(t * n), n + 1)) > max_subsets) - 1


def short_set_links(sets: DataFrame, t: Fraction, longest: int) -> DataFrame:
    """Links (a, b) that join all similar sets of at most ``longest`` words, directly or through others.

    Two sets that share ``k`` words are similar if ``k`` is at least
    ``t / (1 + t)`` times the sum of their sizes. If two sets meet at a subset
    of that size, both are also similar to the smallest set that lists it, so
    links to that one are enough. Two sets that both have more words than a
    small subset are not similar by it, so only the set that equals it is
    looked up there.
    """
    spark = sets.sparkSession
    kept = spark.createDataFrame(
        [(n, k, list(places)) for n in range(1, longest + 1) for k in range(ceil(t * n), n + 1) for places in combinations(range(n), k)],
        "n int, k int, places array<int>")

    def listed(which) -> DataFrame:
        subsets = (sets.withColumn("n", F.size("wset")).join(F.broadcast(kept.where(which)), "n")
                   .select("sid", "n", "k", F.transform("places", lambda i: F.get("wset", i)).alias("subset")))
        return _keyed(subsets, "subset").drop("subset")

    def enough(n, other):
        return F.col("k") * F.lit(t.numerator + t.denominator) >= F.lit(t.numerator) * (n + other)

    proper = F.col("k") < F.col("n")
    hubs = listed(~proper | enough(F.col("k") + 1, F.col("k") + 1)).groupBy(SET_KEY).agg(F.min(F.struct("n", "sid")).alias("hub"))
    return (listed(proper).join(hubs, SET_KEY)
            .where((F.col("sid") != F.col("hub.sid")) & enough(F.col("n"), F.col("hub.n")))
            .select(F.col("hub.sid").alias("a"), F.col("sid").alias("b")))


def similar_set_pairs(sets: DataFrame, threshold: float, max_group: int = MAX_GROUP, longer_than: int = 0) -> DataFrame:
    """Verified pairs (a, b) of set ids with Jaccard >= threshold, a < b.

    ``sets`` has ``sid`` (a unique id) and ``wset`` (distinct tokens). Pairs
    whose sets both have at most ``longer_than`` tokens are left out.

    Candidates meet on (prefix token, length class). A group with more than
    ``max_group`` sets would pair up quadratically, so it meets on one more
    token instead, and so on while groups stay too large. The split is exact:
    with tokens in rarest-first order, a pair that needs an overlap of at
    least ``k`` has its j-th common token (j <= k) among the first
    ``prefix + j - 1`` tokens of each set, so when every pair of a group
    needs at least ``L + 1`` common tokens (``ceil(t m) >= L + 1`` for the
    group's smallest length ``m``), a true pair of a level-``L`` group meets
    again in the level-``L + 1`` group keyed by its first ``L + 1`` common
    tokens. A group whose pairs may share only ``L`` tokens is paired directly.
    """
    t = Fraction(threshold).limit_denominator(10_000)
    num, den = t.numerator, t.denominator
    sets = sets.where(F.size("wset") >= ceil(t * (longer_than + 1)))
    tokens = sets.select("sid", F.explode("wset").alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = tokens.join(broadcast_if_small(freq, 100_000), "token")
    ordered = (ranked.groupBy("sid")
               .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("order")))
    n = F.size("order")
    # The rarest-first token list feeds every level; materialise it once.
    prefixed = ordered.select("sid", n.alias("n"), F.transform("order", lambda s: s.token).alias("ordtok")).checkpoint()

    def prefixes(sets: DataFrame, partner) -> DataFrame:
        """One row per token among which a set meets those of ``partner`` or more tokens.

        ``key`` holds the group's tokens, ``pos`` and ``last`` the positions of
        its first and last one, ``p`` the number of tokens in the prefix.
        """
        needed = _share(Fraction(num, num + den), F.col("n") + partner)
        return (sets.withColumn("p", F.col("n") - needed + 1)
                .select("sid", "n", "class", "p", F.posexplode(F.slice("ordtok", 1, F.col("p"))).alias("pos", "token"))
                .select("sid", "n", "class", "p", "pos", F.array("token").alias("key"), F.col("pos").alias("last")))

    # The longer set of a pair asks, so what a set offers is for sets of its own size or more.
    offers = prefixes(prefixed.withColumn("class", _length_class("n")), F.col("n"))
    fitting = F.sequence(_length_class(_share(t, F.col("n"))), _length_class("n"))
    asks = prefixes(prefixed.where(F.col("n") > longer_than).withColumn("class", F.explode(fitting)),
                    F.greatest(_share(t, F.col("n")), F.floor(F.pow(F.lit(1.25), "class")).cast("int")))

    def extend(rows: DataFrame, level: int) -> DataFrame:
        # Next key token: any later token within the prefix grown by ``level``.
        nxt = F.slice("ordtok", F.col("last") + 2,
                      F.greatest(F.lit(0), F.col("p") + level - 1 - F.col("last")))
        return (rows.join(prefixed.select("sid", "ordtok"), "sid")
                .select("sid", "n", "class", "p", "pos", "key", "last", F.posexplode(nxt).alias("i", "token"))
                .select("sid", "n", "class", "p", "pos", F.concat("key", F.array("token")).alias("key"),
                        (F.col("last") + 1 + F.col("i")).alias("last")))

    def meet(asks: DataFrame, offers: DataFrame) -> DataFrame:
        """Distinct pairs of one level that can still reach the threshold.

        If the key's first token is the pair's first common token, at most
        min(na - pa, nb - pb) tokens can be shared; a true pair passes in the
        group keyed by its own first common tokens.
        """
        pairs = (asks.select("key", "class", F.col("sid").alias("a"), F.col("n").alias("na"), F.col("pos").alias("pa"))
                 .join(offers.select("key", "class", F.col("sid").alias("b"), F.col("n").alias("nb"),
                                     F.col("pos").alias("pb")), ["key", "class"]))
        reachable = F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb"))
        return (pairs.where((F.col("nb") < F.col("na")) | ((F.col("nb") == F.col("na")) & (F.col("a") < F.col("b"))))
                .where(reachable * F.lit(num + den) >= F.lit(num) * (F.col("na") + F.col("nb")))
                .select("a", "b"))

    candidates = None
    level = 1
    while True:
        # Groups too large to pair directly whose pairs all share more than
        # ``level`` tokens; at most (rows / max_group) of them.
        hot = (offers.groupBy("key", "class").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least"))
               .where((F.col("size") > max_group) & (_share(t, F.col("least")) >= level + 1))
               .select("key", "class", F.lit(True).alias("hot"))
               .checkpoint())
        last_level = hot.isEmpty()
        if not last_level:
            hot = broadcast_if_small(hot, 100_000)
            marked_asks = asks.join(hot, ["key", "class"], "left")
            marked_offers = offers.join(hot, ["key", "class"], "left")
            asks, offers = (marked.where(F.col("hot").isNull()) for marked in (marked_asks, marked_offers))
        found = meet(asks, offers)
        candidates = found if candidates is None else candidates.unionByName(found)
        if last_level:
            break
        # Without checkpoints, every level would run all levels before it again.
        asks = extend(marked_asks.where(F.col("hot")), level).checkpoint()
        offers = extend(marked_offers.where(F.col("hot")), level).checkpoint()
        level += 1
    words = sets.select("sid", "wset")
    common = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - common
    return (candidates.distinct()
            .join(words.toDF("a", "wa"), "a").join(words.toDF("b", "wb"), "b")
            .where(common * F.lit(den) >= union * F.lit(num))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def clusters(texts: DataFrame, threshold: float = 0.8, max_group: int = MAX_GROUP) -> DataFrame:
    """text, cluster (smallest text of its component), size and n_docs for components of 2+.

    Components are sought only among word sets that have at least one
    verified link; every other set is its own component.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    t = Fraction(threshold).limit_denominator(10_000)
    # Word sets feed three branches; materialise them once.
    items = _keyed(word_sets(texts), "wset").checkpoint()
    # Links are found between short numbers, which stay the same once they are stored.
    sets = (items.groupBy(*SET_KEY, "wset").agg(F.min("text").alias("min_text"), F.count(F.lit(1)).alias("n_texts"))
            .withColumn("sid", F.monotonically_increasing_id()).checkpoint())
    short = longest_short_set(t)
    links = short_set_links(sets.select("sid", "wset"), t, short).unionByName(
        similar_set_pairs(sets.select("sid", "wset"), threshold, max_group, longer_than=short))
    component = connected_components(links).withColumnRenamed("id", "sid")
    named = sets.drop("wset").join(component, "sid", "left").withColumn("component", F.coalesce("component", "sid"))
    found = (named.groupBy("component").agg(F.min("min_text").alias("cluster"), F.sum("n_texts").alias("size"))
             .where("size >= 2"))
    return (items.join(named.join(found, "component").select(*SET_KEY, "cluster", "size"), SET_KEY)
            .select("text", "cluster", "size", "n_docs"))
