"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf. Within a group (a source, say) the leaves stand in order of
their key, and three neighbours at a time are hashed together until one hash,
the group's subroot, is left. The subroots are hashed together in the same way;
the last hash stands for the whole dataset.

The manifest keeps the tree as node rows linked to their parents. A link spans up
to SPAN levels at once and carries the siblings met on the way, so a row of a very
large dataset reaches the root in a few steps. A recursive query climbs from every
leaf, gathers its siblings and hashes a presented copy of the row up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.operators.positions import with_positions
from moodcast.sources.workspace import ensure_checkpoint_dir

FANOUT = 3
SPAN = 6  # levels that one link climbs
BLOCK = FANOUT ** SPAN  # neighbouring nodes that share a link's target
CLIMB = "array<struct<before: binary, after: binary>>"
NODES = f"id string, up string, climb {CLIMB}, subroot binary, top binary, tier int"


def encoded(value: Column | str) -> Column:
    """``-`` for null, else the length in UTF-8 bytes, a colon and the value as text."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(values: Sequence[Column | str]) -> Column:
    """The leaf of a row: SHA-256 over its encoded values, as bytes."""
    return F.unhex(F.sha2(F.concat(*map(encoded, values)).cast("binary"), 256))


def joined_hash(hashes: Sequence[bytes]) -> bytes:
    """The parent of neighbouring nodes: SHA-256 over their hashes as hexadecimal text."""
    return hashlib.sha256(b"".join(hashes).hex().encode()).digest()


def climbs(hashes: list[bytes], levels: int) -> tuple[bytes, list[list[dict[str, bytes]]]]:
    """The first node ``levels`` above ``hashes``, and the siblings on every member's way there."""
    rows = [hashes]
    for _ in range(levels):
        rows.append([joined_hash(rows[-1][i:i + FANOUT]) for i in range(0, len(rows[-1]), FANOUT)])
    ways: list[list[dict[str, bytes]]] = []
    for at in range(len(hashes)):
        way = []
        for row in rows[:-1]:
            first = at - at % FANOUT
            way.append({"before": b"".join(row[first:at]), "after": b"".join(row[at + 1:first + FANOUT])})
            at //= FANOUT
        ways.append(way)
    return rows[-1][0], ways


def _climbs(hashes: pa.Array, levels: pa.Array) -> pa.Array:
    found = [climbs(h, n) for h, n in zip(hashes.to_pylist(), levels.to_pylist())]
    way = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    return pa.StructArray.from_arrays(
        [pa.array([top for top, _ in found], pa.binary()), pa.array([ways for _, ways in found], pa.list_(way))], ["top", "ways"])


def _write_links(nodes: DataFrame, path: str, last: Column) -> DataFrame:
    """Write every tier of the trees above ``nodes`` below ``path``; returns tree and top of each.

    ``nodes`` holds tree, position, n_rows, hash and a struct ``row`` to keep.
    ``last`` is where the uppermost links lead.
    """
    spark, tier, tops = nodes.sparkSession, 0, None
    find = F.arrow_udf(_climbs, f"struct<top: binary, ways: array<{CLIMB}>>")
    while True:
        levels = sum((F.col("n_rows") > FANOUT ** level).cast("int") for level in range(SPAN))
        blocks = (nodes.groupBy("tree", "n_rows", F.floor(F.col("position") / BLOCK).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("position", "hash", "row"))).alias("members"))
                  .withColumn("found", find(F.transform("members", lambda m: m.hash), levels)))
        up = F.when(F.col("n_rows") > BLOCK, F.concat_ws("/", F.lit(tier + 1), "block", "tree")).otherwise(last)
        folder = f"{path}/tier={tier}"
        (blocks.select("tree", "n_rows", "block", up.alias("up"), F.col("found.top").alias("top"),
                       F.explode(F.arrays_zip("members", "found.ways")).alias("m"))
         .select("tree", "n_rows", "block", "up", "m.members.position", "m.members.row.*", F.col("m.members.hash").alias("hash"),
                 F.col("m.ways").alias("climb"), F.when(F.col("m.members.position") % BLOCK == 0, F.col("top")).alias("top"))
         .write.parquet(folder))
        heads = spark.read.parquet(folder).where("top IS NOT NULL")
        done = heads.where(F.col("n_rows") <= BLOCK).select("tree", "top")
        tops = done if tops is None else tops.unionByName(done)
        rest = heads.where(F.col("n_rows") > BLOCK)
        if rest.isEmpty():
            return tops
        tier += 1
        nodes = rest.select("tree", F.col("block").alias("position"), F.ceil(F.col("n_rows") / BLOCK).alias("n_rows"), F.col("top").alias("hash"),
                            F.struct(F.concat_ws("/", F.lit(tier), "block", "tree").alias("id")).alias("row"))


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str], group: str = "source", key: str = "doc_id",
                   presented: dict[str, Column] | None = None) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    A leaf covers ``columns``. ``presented`` gives, by column name, the values
    of the copy that is to be checked against the manifest; columns left out
    are taken to be unchanged. Null groups form one group, before all others;
    null keys come first in theirs. Rows that share a key are ordered by their
    hash, so repeated rows are leaves of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shown = [(presented or {}).get(c, F.col(c)) for c in columns]
    leaves = docs.select(
        F.col(key).alias("key"), F.col(group).cast("string").alias("group"), row_hash(columns).alias("hash"),
        (row_hash(shown) if presented else F.lit(None).cast("binary")).alias("shown"),
        F.monotonically_increasing_id().alias("nth")).checkpoint()
    placed = with_positions(leaves, ["group"], ["key", "hash", "nth"])
    top_of = F.concat(F.lit("of "), F.col("tree"))
    subroots = _write_links(placed.select(
        encoded("group").alias("tree"), "position", "n_rows", "hash",
        F.struct("key", "group", F.coalesce("shown", "hash").alias("shown")).alias("row")), f"{path}/rows", top_of)
    # One row per group. The first leaf of a group tells which value the group has.
    first = docs.sparkSession.read.parquet(f"{path}/rows/tier=0").where("position = 0").select("tree", "group")
    ordered = with_positions(subroots.join(first, "tree"), [], ["group"])
    _write_links(ordered.select(
        F.lit("").alias("tree"), "position", "n_rows", F.col("top").alias("hash"),
        F.struct(top_of.alias("id"), F.col("top").alias("subroot")).alias("row")), f"{path}/groups", F.lit(None).cast("string"))


def _hex(value: str) -> str:
    return f"lower(hex({value}))"


# Hashing a node up along a link, and the siblings that the link passes.
_FOLD = ("aggregate({link}.climb, {start}, (h, s) -> unhex(sha2(cast(concat("
         f"{_hex('s.before')}, {_hex('h')}, {_hex('s.after')}) AS binary), 256)))")
_SIBLINGS = "aggregate({link}.climb, {start}, (found, s) -> concat(found, s.before, s.after))"
CLIMB_QUERY = f"""
WITH RECURSIVE climb(key, leaf, up, subroot, folded, siblings) AS (
  SELECT key, hash, up, cast(NULL AS binary), {_FOLD.format(link='l', start='l.shown')}, {_SIBLINGS.format(link='l', start="unhex('')")}
  FROM leaves l
  UNION ALL
  SELECT c.key, c.leaf, n.up, coalesce(c.subroot, n.subroot), {_FOLD.format(link='n', start='c.folded')}, {_SIBLINGS.format(link='n', start='c.siblings')}
  FROM climb c JOIN nodes n ON c.up = n.id
)
SELECT key, {_hex('leaf')} AS leaf, {_hex('subroot')} AS subroot, sha2(cast({_hex('siblings')} AS binary), 256) AS proof_sha256, {_hex('folded')} AS folded_root
FROM climb WHERE up IS NULL
"""


def prove(spark: SparkSession, path: str, proofs_path: str, key: str = "doc_id") -> DataFrame:
    """Climb from every leaf of the manifest at ``path``; proofs are kept in the new folder ``proofs_path``.

    One row per row of the dataset: its key, leaf, subroot, root, the digest
    of its siblings from the leaf up, the root that its presented copy leads to
    and whether that is the manifest's. An empty dataset gives no rows.
    """
    # A session of its own, because the query may return more rows than recursion does by default.
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    leaves = session.read.parquet(f"{path}/rows/tier=0")
    inner, groups = (session.read.schema(NODES).parquet(f"{path}/{part}") for part in ("rows", "groups"))
    leaves.createOrReplaceTempView("leaves")
    inner.where("tier > 0").unionByName(groups).createOrReplaceTempView("nodes")
    session.sql(CLIMB_QUERY).write.parquet(proofs_path)
    last = groups.where("up IS NULL AND top IS NOT NULL").select(F.lower(F.hex("top"))).first()
    root = F.lit(last and last[0])
    return spark.read.parquet(proofs_path).select(
        F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
