"""Rule-based compound scorer: each heuristic moves the score the right way."""

from __future__ import annotations

from moodcast.operators import vader

LEXICON = [("good", 1.9), ("bad", -2.5), ("great", 3.1), ("happy", 2.7)]


def score(spark, texts):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = vader.compound_scores(df, lex, ("id",)).orderBy("id").collect()
    return [r.compound for r in rows]


def test_heuristics(spark):
    base, neg, boost, damp, caps, excl, but = score(spark, [
        "the day is good", "the day is not good", "the day is very good",
        "the day is slightly good", "the day is GOOD", "the day is good!!!",
        "the day is good but bad"])
    assert base > 0 and neg < 0
    assert boost > base > damp
    assert caps > base
    assert excl > base
    assert but < 0


def test_bounds_and_nulls(spark):
    got = score(spark, ["good good good great happy great!!!!", "", "no rated words", None])
    assert 0 < got[0] <= 1.0
    assert got[1] == 0.0 and got[2] == 0.0 and got[3] is None


def test_phrases_and_idioms(spark):
    plain, kind_of, bad, kind_of_bad, idiom = score(spark, [
        "a good day", "a kind of good day", "a bad day", "a kind of bad day", "such a bad ass day"])
    assert 0 < kind_of < plain
    assert bad < kind_of_bad < 0
    assert idiom > 0


def test_a_large_lexicon_is_joined(spark, monkeypatch):
    texts = ["the day is not very good", "GOOD but bad!!", "happy great good day", "never so good", "", None, "kind of great"]
    want = score(spark, texts)
    monkeypatch.setattr(vader, "lookup_if_small", lambda lexicon: None)
    assert score(spark, texts) == want
