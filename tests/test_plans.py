"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from conftest import tables_dir

from moodcast.plans import analytics, markets, post_topic, store_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def shuffles(p: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin)", p))


def test_lexicon_score_shuffles_partials_only_no_python(spark):
    p = plan(post_topic.lexicon_score(spark, tables_dir("sf0.01")))
    # One shuffle removes repeated deliveries (after a map-side distinct); the
    # other carries per-post partial sums.
    assert shuffles(p) == 2
    assert "partial_count" in p and "SortAggregate" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_json_is_read_once_as_element_and_once_as_member(spark):
    """Strict parsing needs both readings; further references must not repeat them."""
    p = plan(post_topic.keyword_rules(spark, tables_dir("sf0.01")))
    assert p.count("parseJson") == 2
    assert "Generate" in p


def test_rules_shuffle_their_codes_not_texts(spark):
    text = formatted(spark, post_topic.keyword_rules(spark, tables_dir("sf0.01")))
    exchanged = re.search(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text).group(1)
    assert "prediction" in exchanged and "text" not in exchanged and "value" not in exchanged


def test_latest_posts_is_top_n_not_a_sort(spark):
    p = plan(store_reports.latest_posts(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p and "rangepartitioning" not in p


def test_scans_read_only_needed_columns(spark):
    text = formatted(spark, store_reports.recent_mood_summary(spark, tables_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["doc_id:string,sentiment:string,score:double"]


def test_bars_combine_map_side(spark):
    p = plan(markets.intraday_bars_1min(spark, tables_dir("sf0.01")))
    # Copies are dropped by a hash distinct and bars are built from partial
    # aggregates: no sort-based aggregation of raw prints.
    assert "partial_min_by" in p and "partial_count" in p
    assert "BroadcastHashJoin" in p


def test_top_terms_limit_per_group_before_shuffle(spark):
    p = plan(store_reports.top_terms_by_sentiment(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in p


def test_user_profiles_combine_map_side(spark):
    p = plan(store_reports.sentiment_by_user(spark, tables_dir("sf0.01")))
    assert "partial_count" in p and shuffles(p) == 1


def test_distinct_users_use_a_sketch(spark):
    p = plan(analytics.approx_distinct_users_per_day(spark, tables_dir("sf0.01")))
    assert "approx_count_distinct" in p or "HyperLogLogPlusPlus" in p
