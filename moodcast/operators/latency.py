"""Wall-clock time of each scorer per call.

Scorers are generated JVM code without a time per row, and a Spark job takes
much longer to start than to score a few posts. So the same posts are read once
with a scorer and once without, repeated until the difference is long enough to
measure, and the difference is divided by the number of calls that each core made.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATENCY_COLUMNS = ("vader_latency", "nb_latency", "lr_latency")
COPY = "copy_number"

MOST_CALLS = 30_000_000
MEASURABLE_SECONDS = 0.1
CLOCK_SECONDS = 1e-9  # a call takes at least this long


def _run(job: DataFrame) -> None:
    job.write.format("noop").mode("overwrite").save()


def _seconds(job: DataFrame) -> float:
    start = time.perf_counter()
    _run(job)
    return time.perf_counter() - start


def seconds_per_call(posts: DataFrame, scorers: Sequence[Callable[[DataFrame], DataFrame]]) -> list[float | None]:
    """Mean seconds that each of ``scorers`` takes for one of ``posts``; None without posts.

    ``posts`` must be materialised. A scorer adds its result to the rows it is
    given; these are the posts, several times over, told apart by ``COPY``.
    """
    n_rows = posts.count()
    if not n_rows:
        return [None] * len(scorers)
    at_once = max(1, min(posts.rdd.getNumPartitions(), posts.sparkSession.sparkContext.defaultParallelism))

    def repeated(times: int) -> DataFrame:
        return posts.withColumn(COPY, F.explode(F.sequence(F.lit(1), F.lit(times))))

    none = posts.withColumn(COPY, F.explode(F.slice(F.sequence(F.lit(1), F.lit(1)), 1, 0)))

    @cache
    def reading(times: int) -> float:
        return _seconds(repeated(times))

    _run(none)  # compiles the code and calls nothing
    found = []
    for scorer in scorers:
        _run(scorer(none))
        times = 1
        while True:
            extra = _seconds(scorer(repeated(times))) - reading(times)
            if extra >= MEASURABLE_SECONDS or n_rows * times * 8 > MOST_CALLS:
                break
            times *= 8
        found.append(max(extra * at_once / (n_rows * times), CLOCK_SECONDS))
    return found
