"""Column expressions: keyword rules, labels, signal, tokens and cashtags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodcast.functions import (
    RULE_A,
    RULE_B,
    cashtag_symbols,
    keyword_class,
    lexicon_tokens,
    market_signal,
    polarity,
    weak_label,
)

# Made-up posts with their rule A, rule B and weak labels.
SENTENCES = [
    ("Nothing to report before the open", 2.0, 2.0, "neutral"),
    ("They hate the new logo", 0.0, 2.0, "negative"),
    ("A bad quarter for airlines", 2.0, 0.0, "neutral"),
    ("Strong growth in the north", 1.0, 2.0, "positive"),
    ("Second PROFIT warning this year", 1.0, 1.0, "positive"),
    ("A small loss on the bond desk", 0.0, 0.0, "negative"),
    ("Happy with the new terms", 1.0, 2.0, "positive"),
]


def test_sentences(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SENTENCES], "text string")
    rows = df.select("text", keyword_class("text", RULE_A).alias("a"),
                     keyword_class("text", RULE_B).alias("b"),
                     weak_label("text").alias("w")).collect()
    got = {r.text: (r.a, r.b, r.w) for r in rows}
    for text, a, b, w in SENTENCES:
        assert got[text] == (a, b, w), text


@pytest.mark.parametrize("text,rule,code", [
    ("PROFIT and LOSS", RULE_A, 0.0),
    ("whatever", RULE_A, 0.0),
    ("not happy", RULE_A, 1.0),
    ("", RULE_A, 2.0),
    (None, RULE_A, None),
    ("goodbye", RULE_B, 1.0),
    ("a good badge", RULE_B, 0.0),
    ("nonprofit", RULE_A, 1.0),
])
def test_keyword_edges(spark, text, rule, code):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(keyword_class("text", rule)).first()[0] == code


@pytest.mark.parametrize("score,label", [
    (0.05, "positive"), (-0.05, "negative"), (0.0499, "neutral"), (None, None),
    (float("nan"), None), (1.0, "positive"), (-1.0, "negative")])
def test_polarity_bounds_inclusive(spark, score, label):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(polarity("s")).first()[0] == label


@pytest.mark.parametrize("avg,signal", [
    (0.0, "bearish"), (0.01, "bullish"), (-0.3, "bearish"), (None, None), (float("nan"), None)])
def test_market_signal(spark, avg, signal):
    df = spark.createDataFrame([(avg,)], "s double")
    assert df.select(market_signal("s")).first()[0] == signal


def test_lexicon_tokens(spark):
    # Made-up texts covering punctuation, tabs, line breaks and a no-break space.
    rows = [("Hello, World!!  $TSLA (great)",), ("a\tb\nc",), ("x y",), ("'quoted' ...",),
            ("   ",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(lexicon_tokens("text")).collect()]
    assert got == [["hello", "world", "tsla", "great"], ["a", "b", "c"], ["x y"], ["quoted"],
                   [], None]


def test_cashtags(spark):
    df = spark.createDataFrame([("$tsla and $AAPL, $TOOLONG $$GOOGL $A1 $abcde$fg",)], "text string")
    assert df.select(cashtag_symbols("text")).first()[0] == ["TSLA", "AAPL", "GOOGL", "A", "ABCDE", "FG"]


def test_rules_have_no_python(spark):
    df = spark.range(3).select(F.lit("some profit").alias("text"))
    plan = df.select(keyword_class("text"), weak_label("text"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_only_one_whole_json_value_parses(spark):
    from moodcast.operators.strict_json import with_json
    good = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', "1", "null", "[1,2]", '"x"', "[]"]
    bad = ["", " ", '{"a":1} trailing', '{"a":1}}', '{"a":1}{"b":2}', "1, 2", "1],[2", "1]", '1,"b":2', "{oops", "[1", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.j for r in with_json(df, "v", F.col("t")).select("t", F.to_json("v").alias("j"), F.col("v").isNotNull().alias("k")).collect() if r.k}
    assert set(got) == set(good)
    assert got['{"a":1,"a":2}'] == '{"a":2}'


def test_times_do_not_depend_on_the_session_zone(spark):
    from moodcast.functions.time import seconds_to_timestamp, utc_date, utc_floor
    df = spark.createDataFrame([(1772366400.5,), (-3600.0,), (1.7723664e15,), (1e300,), (float("nan"),), (None,)], "s double")
    t = seconds_to_timestamp("s")
    want = [(1772366400, 20513), (-3600, -1), *[(None, None)] * 4]
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(F.unix_seconds(utc_floor(t, 3600)), F.unix_date(utc_date(t))).collect()
            assert [tuple(r) for r in rows] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
