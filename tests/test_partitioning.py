"""Results do not depend on how the input is split or how many shuffle partitions run."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, tables_dir

from moodcast.plans import analytics, markets, post_topic, store_reports

JOBS = [
    (post_topic, "lexicon_score"), (post_topic, "dedupe_post_messages"),
    (post_topic, "offset_gap_report"), (post_topic, "post_volume_per_minute"),
    (store_reports, "recent_mood_summary"), (store_reports, "repeated_text_users"),
    (store_reports, "top_terms_by_sentiment"), (markets, "intraday_bars_1min"),
    (markets, "post_price_asof"), (markets, "symbol_signal_board"),
    (analytics, "vader_compound_score"), (analytics, "near_duplicate_clusters"),
]

SPLIT = {"spark.sql.files.maxPartitionBytes": "65536", "spark.sql.files.openCostInBytes": "0",
         "spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_result_under_other_partitioning(spark, module, name):
    folder = tables_dir("sf0.01")
    want = getattr(module, name)(spark, folder).collect()
    old = {k: spark.conf.get(k, None) for k in SPLIT}
    try:
        for k, v in SPLIT.items():
            spark.conf.set(k, v)
        got = getattr(module, name)(spark, folder).collect()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(got, want, name)
