"""moodcast: sentiment and market-signal analytics on Spark.

Short posts arrive as JSON messages on a topic. moodcast decodes and validates
them, scores each post with a word-valence lexicon and two keyword rules,
stores the scored posts, summarises recent mood for a dashboard, evaluates the
lexicon labels against keyword-derived labels, trains TF-IDF text
classifiers, builds price bars from trade prints and vendor quote payloads,
and sets recent sentiment beside prices as a bullish or bearish call.

Everything is a DataFrame operator: batch jobs and Structured Streaming jobs
share the same column expressions. Nothing runs on import.

Subpackages:

- ``functions``: Column -> Column expressions (tokens, rules, labels).
- ``sources``: readers and writers for tables, topics and the store.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: complete jobs, each a function of (spark, tables_dir).
- ``streaming``: continuous jobs over the post topic, the store and feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
