"""Influence of accounts: PageRank over who reposts whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

REPOST_PATTERN = "^[Rr][Tt] @([A-Za-z0-9_]+):"


def reposted_account(text: Column | str) -> Column:
    """The account that a post repeats (``RT @name: ...``), lower-cased; null for other posts."""
    name = F.regexp_extract(text, REPOST_PATTERN, 1)
    return F.when(name != "", F.lower(name))


def repost_links(posts: DataFrame) -> DataFrame:
    """(account, reposted): one row for every two accounts of which the first reposts the second."""
    return (posts.select(F.lower("user").alias("account"), reposted_account("text").alias("reposted"))
            .where("account IS NOT NULL AND reposted IS NOT NULL AND account != reposted").distinct())


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, links_per_task: int = 1_000_000) -> DataFrame:
    """account, influence, n_reposters and n_reposted for every account on a link.

    An account passes ``damping`` of its influence to those it reposts, in
    equal parts; accounts that repost nobody pass theirs to all. Influences sum
    to 1 and are within the share ``tolerance`` of the exact solution: the
    rounds end when no account changes by more than that share of what every
    account gets unconditionally, ``(1 - damping) / N``.

    What an account receives is summed inside tasks first. What it passes on
    is spread over several keys when it has more than ``links_per_task`` links,
    so no account loads a single task. Every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    ends = (links.select("account", F.lit(0).alias("reposters"), F.lit(1).alias("reposts"))
            .unionByName(links.select(F.col("reposted").alias("account"), F.lit(1).alias("reposters"), F.lit(0).alias("reposts"))))
    accounts = ends.groupBy("account").agg(F.sum("reposters").alias("n_reposters"), F.sum("reposts").alias("n_reposted")).checkpoint()
    n = accounts.count()
    spread = F.ceil(F.col("n_reposted") / links_per_task).cast("int")
    busy = accounts.where(F.col("n_reposted") > links_per_task).select("account", spread.alias("parts"))
    edges = (links.join(broadcast_if_small(busy), "account", "left")
             .select("account", "reposted", F.coalesce(F.pmod(F.xxhash64("reposted"), "parts"), F.lit(0)).cast("int").alias("part"))
             .checkpoint())

    state = accounts.withColumn("influence", F.lit(1.0) / max(n, 1)).withColumn("change", F.lit(1.0))
    idle = F.sum(F.when(F.col("n_reposted") == 0, F.col("influence")).otherwise(0.0))
    while n:
        change, unpassed = state.agg(F.max("change"), idle).first()
        if change <= tolerance * (1 - damping) / n:
            break
        passed = (state.where("n_reposted > 0")
                  .select("account", (F.col("influence") / F.col("n_reposted")).alias("passed"), F.explode(F.sequence(F.lit(0), spread - 1)).alias("part"))
                  .join(edges, ["account", "part"])
                  .groupBy(F.col("reposted").alias("account")).agg(F.sum("passed").alias("received")))
        new = F.lit((1 - damping) / n + damping * unpassed / n) + damping * F.coalesce("received", F.lit(0.0))
        state = (state.join(passed, "account", "left")
                 .select("account", "n_reposters", "n_reposted", new.alias("influence"), F.abs(new - F.col("influence")).alias("change"))
                 .checkpoint())
    return state.select("account", "influence", "n_reposters", "n_reposted")
