"""Tables that grow or change by publishing whole versions atomically.

A versioned table is a folder of ``version=<n>`` sub-folders. Each holds
either ``all`` rows of the table or only the rows ``added`` to the version
before it, so an append never touches files already written, and may hold
side tables that describe the change. A writer fills
a private staging folder and then renames it to the next version number. The
rename fails when that number is taken: of two writers that started from the
same version, the second gets an error and can start over from the new one.
Readers never see a half-written version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="
ALL, ADDED = "all", "added"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, base: str) -> list[int]:
    """Committed version numbers of a table, ascending."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_version(spark: SparkSession, base: str, version: int) -> DataFrame:
    """The whole table as of one version: its last full copy and all rows added since."""
    paths = []
    for number in range(version, -1, -1):
        full, fs = _fs(spark, f"{base}/{_PREFIX}{number}/{ALL}")
        if fs.exists(full):
            return spark.read.parquet(f"{base}/{_PREFIX}{number}/{ALL}", *paths)
        paths.append(f"{base}/{_PREFIX}{number}/{ADDED}")
    raise FileNotFoundError(f"{base} has no full copy at or before version {version}")


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest committed version, or None for a new table."""
    found = versions(spark, base)
    return read_version(spark, base, found[-1]) if found else None


def read_side_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The rows of the side table ``name`` from all versions that have one, or None."""
    paths = [f"{base}/{_PREFIX}{number}/{name}" for number in versions(spark, base)]
    present = [path for path in paths if _fs(spark, path)[1].exists(_fs(spark, path)[0])]
    return spark.read.parquet(*present) if present else None


def commit(df: DataFrame, base: str, number: int | None = None, kind: str = ALL,
           side_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish ``df`` as version ``number`` and return the table as of then.

    ``number`` is one more than the version that ``df`` was computed from; by
    default the next free one. ``kind`` tells whether ``df`` holds all rows or
    those added. ``side_tables`` appear together with the version, under their
    names. Raises RuntimeError when another writer took the number.
    """
    spark = df.sparkSession
    if number is None:
        number = max(versions(spark, base), default=-1) + 1
    staging, target = f"{base}/_staging-{uuid.uuid4().hex}", f"{base}/{_PREFIX}{number}"
    df.write.mode("errorifexists").parquet(f"{staging}/{kind}")
    for name, table in (side_tables or {}).items():
        table.write.mode("errorifexists").parquet(f"{staging}/{name}")
    _rename_to_new(spark, staging, target)
    return read_version(spark, base, number)


def _rename_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if ``target`` exists (``FileSystem.rename`` would move into it)."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    (src, fs), (dst, _) = _fs(spark, source), _fs(spark, target)
    files = hadoop.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    no_options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(src, dst, no_options)
    except Exception as error:
        if fs.exists(dst):
            raise RuntimeError(f"another writer published {target} first") from error
        raise
