"""Lexicon scoring: both execution strategies, bounds, coverage."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodcast.operators import lexicon as lex

LEXICON = [("good", 1.9), ("bad", -2.5), ("great", 3.1), (":)", 2.0), ("kind of", 0.5)]


def lexicon_frame(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def test_scores_and_counts(spark):
    # Made-up posts; the last has no rated word and the null text has no score.
    rows = [(1, "Good, GOOD and bad!"), (2, "great :)"), (3, "nothing here"), (4, None)]
    posts = spark.createDataFrame(rows, "partition int, text string")
    out = {r.partition: r for r in lex.lexicon_scores(
        posts, lexicon_frame(spark), key_cols=("partition",)).collect()}
    s = 1.9 + 1.9 - 2.5
    assert out[1].n_tokens == 4 and out[1].n_rated == 3
    assert math.isclose(out[1].score, s / math.sqrt(s * s + 15))
    assert out[3].score == 0.0 and out[3].valence_sum == 0.0
    assert out[4].score is None


def test_strategies_agree(spark):
    import os
    from conftest import tables_dir
    from moodcast.operators import messages
    from moodcast.sources.tables import read_table
    folder = tables_dir("sf0.01")
    posts = messages.good_posts(read_table(spark, folder, "post_messages"), "text")
    lexicon = read_table(spark, folder, "lexicon")
    a = lex.lexicon_scores(posts, lexicon, strategy="literal").select(
        "partition", "offset", "n_tokens", "n_rated", "score")
    b = lex.lexicon_scores(posts, lexicon, strategy="join").select(
        "partition", "offset", F.col("n_tokens").alias("n2"), F.col("n_rated").alias("r2"),
        F.col("score").alias("s2"))
    j = a.join(b, ["partition", "offset"], "full")
    bad = j.where((F.col("n_tokens") != F.col("n2")) | (F.col("n_rated") != F.col("r2"))
                  | (F.abs(F.col("score") - F.col("s2")) > 1e-12) | F.col("s2").isNull()
                  | F.col("score").isNull())
    assert bad.count() == 0 and j.count() == posts.count()
    assert os.path.isdir(folder)


def test_literal_plan_has_no_shuffle(spark):
    posts = spark.createDataFrame([("good",)], "text string")
    plan = lex.lexicon_scores(posts, lexicon_frame(spark), key_cols=())._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_a_score_splits_each_text_once(spark):
    posts = spark.createDataFrame([("a good day",)], "text string")
    lookup = lex.lookup_if_small(lexicon_frame(spark))
    scored = posts.select(lex.score_columns(F.col("text"), lookup)["score"].alias("score"))
    physical = scored._jdf.queryExecution().executedPlan().toString()
    assert physical.count("split(") == 1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("goodbatre :)!\t GOB")), max_size=30),
                min_size=1, max_size=20))
def test_scores_stay_in_range(spark, texts):
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "partition int, text string")
    for r in lex.lexicon_scores(posts, lexicon_frame(spark), key_cols=("partition",)).collect():
        assert -1.0 <= r.score <= 1.0
        assert r.n_rated <= r.n_tokens


def test_a_lexicon_too_large_for_a_lookup_is_joined(spark, monkeypatch):
    from moodcast.operators import lexicon, scoring
    words = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("fine", 0.8)], "token string, valence double")
    posts = spark.createDataFrame([(0, i, t) for i, t in enumerate(["good good", "bad fine day", "", None])],
                                  "partition int, offset long, text string")
    small = scoring.enrich(posts, words).orderBy("offset").collect()
    missing = lexicon.unrated_token_counts(posts, words).collect()
    monkeypatch.setattr(lexicon, "MAX_LITERAL_ENTRIES", 2)
    assert lexicon.lookup_if_small(words) is None
    assert [r.score for r in scoring.enrich(posts, words).orderBy("offset").collect()] == [r.score for r in small]
    assert [r.token for r in missing] == ["day"]
