"""A Merkle manifest: one digest vouches for a dataset, and a short path of digests for any of its rows.

The rows of a group are the leaves of a tree in which every two neighbours give the digest of their parent; the roots
of the groups are the leaves of one more tree. The trees are built by time-forward processing:

* going up, a queue ordered by level and place delivers digests to parents;
* going back, in reverse order, each parent delivers the rest of the path to its children.

Within a block of neighbouring leaves the queue is a heap. Digests that leave a block are sorted by Spark, and become
the leaves of the next layer of blocks. A layer has 4,096 times fewer nodes than the one below, so the largest of
groups is spread over many tasks and takes a few layers.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caleta.operators.joins import join_dimension
from caleta.session import materialize

LEFT, RIGHT, ALONE = "L", "R", ""  # what a step of a path begins with: where the sibling stands, if there is one
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of every value its length in bytes, a colon and the value; of a null, a hyphen."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` within their group ``of``, from 0, and the group's ``total``."""
    part = F.shiftright("at", 33)
    ordered = materialize(nodes.repartitionByRange("of", *order).sortWithinPartitions("of", *order)
                          .withColumn("at", F.monotonically_increasing_id())).withColumn("part", part)
    group = Window.partitionBy("of")  # one row per partition that holds the group
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("of", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "of", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(group).alias("total"))
    return join_dimension(ordered, starts, ["of", "part"]).withColumn("place", F.col("at") + F.col("shift")) \
        .drop("at", "part", "shift")


def _swept(table: pa.Table, span: int) -> tuple[str, list[list[str]], pa.Table]:
    """The digest on top of a block, the children of all nodes in the order of the sweep, and the leaves in order.

    A block spans ``span`` levels, or the whole tree if that has fewer.
    """
    table = table.sort_by("place")
    levels = min(span, (table.column("total")[0].as_py() - 1).bit_length())
    queue = [(0, place, digest) for place, digest in enumerate(table.column("digest").to_pylist())]
    families = []
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        family = [digest]
        if queue and queue[0][:2] == (level, place + 1):
            family.append(heappop(queue)[2])
        families.append(family)
        heappush(queue, (level + 1, place // 2, sha256("".join(family).encode()).hexdigest()))
    return queue[0][2], families, table


def _paths(families: list[list[str]], rest: list[str]) -> Iterator[list[str]]:
    """The path of every leaf of a block, last leaf first; ``rest`` is the path from the block's top."""
    waiting = deque([rest])
    for family in reversed(families):
        rest = waiting.popleft()
        if len(family) == 2:
            waiting.append([LEFT + family[0], *rest])
            waiting.append([RIGHT + family[1], *rest])
        else:
            waiting.append([ALONE, *rest])
    return iter(waiting)


def _layers(leaves: DataFrame, span: int) -> list[DataFrame]:
    """``leaves`` and the layers of block tops above them, up to one node per group."""
    def climb(table):
        top, _, table = _swept(table, span)
        total = -(-table.column("total")[0].as_py() // (1 << span))
        return table.select(["of"]).slice(0, 1).append_column("place", pa.array([table.column("place")[0].as_py() >> span])) \
            .append_column("total", pa.array([total])).append_column("digest", pa.array([top]))

    layers = [leaves]
    schema = f"of {leaves.schema['of'].dataType.simpleString()}, place bigint, total bigint, digest string"
    while (layers[-1].agg(F.max("total")).first()[0] or 0) > 1:
        nodes = layers[-1].select("of", "place", "total", "digest", F.shiftright("place", span).alias("block"))
        layers.append(materialize(nodes.groupBy("of", "block").applyInArrow(climb, schema)))
    return layers


def _delivery(own: list[str], passed: list[str], span: int):
    """Function that gives the leaves of a block their paths, from that of the block's top."""
    def deliver(table, above):
        _, families, table = _swept(table, span)
        found = list(_paths(families, above.column("path")[0].as_py()))[::-1]
        table = table.select(own).append_column("path", pa.array(found, pa.list_(pa.string())))
        for name in passed:
            table = table.append_column(name, pa.array([above.column(name)[0].as_py()] * len(table), pa.string()))
        return table

    return deliver


def _descend(layers: list[DataFrame], paths: DataFrame, span: int) -> DataFrame:
    """``layers[0]`` with the ``path`` of every node; ``paths`` has that of each group's top, and what it passes on."""
    passed = [c for c in paths.columns if c not in ("of", "path")]
    paths = paths.withColumn("place", F.lit(0).cast("bigint"))
    for nodes in reversed(layers[:-1]):
        own = [c for c in nodes.columns if c != "total"]
        schema = ", ".join([*(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in own), "path array<string>",
                            *(f"{name} string" for name in passed)])
        blocks = nodes.withColumn("block", F.shiftright("place", span)).groupBy("of", "block")
        above = paths.select("of", F.col("place").alias("block"), "path", *passed)
        paths = blocks.cogroup(above.groupBy("of", "block")).applyInArrow(_delivery(own, passed, span), schema)
    if len(layers) == 1:
        return layers[0].drop("total").join(paths.drop("place"), "of")
    return paths


def dataset_manifest(documents: DataFrame, received: Column | None = None, columns: tuple[str, ...] = COLUMNS,
                     id_column: str = "doc_id", group_column: str = "lang", block_levels: int = 12) -> DataFrame:
    """Every row's digest, the digests of its group and of the dataset, and the path that proves it belongs to them.

    Leaves are ordered by ``id_column`` within the group, groups by ``group_column``, in both cases nulls first and
    texts by bytes; rows that share an id are ordered by their digest. Where a level has an odd number of nodes, the
    digest of the last one alone is its parent. Returns ``id_column``, ``leaf``, ``subroot`` (of the group), ``root``
    and ``path``: the siblings from the leaf to the root, each after ``L`` or ``R`` for its side; empty where there is
    none. ``received``, if given, is kept as a column: the digest of the row as it arrived, to be checked.
    One task handles 2**``block_levels`` neighbouring leaves at a time.

    Null values have a digest of their own, every repeated row is a leaf, and an empty table gives no rows.
    """
    leaf = row_digest(*columns)
    rows = materialize(documents.select(F.struct(F.col(group_column).alias("value")).alias("of"), F.col(id_column).alias("id"),
                                        leaf.alias("digest"), (leaf if received is None else received).alias("received")))
    groups = _layers(_in_order(rows, "id", "digest"), block_levels)
    tops = groups[-1].select(F.struct(F.lit(None).cast("int").alias("value")).alias("of"), F.col("of").alias("group"), "digest")
    dataset = _layers(_in_order(tops, "group"), block_levels)
    start = dataset[-1].select("of", F.array().cast("array<string>").alias("path"), F.col("digest").alias("root"))
    above = _descend(dataset, start, block_levels).select(F.col("group").alias("of"), "path", "root", F.col("digest").alias("subroot"))
    kept = [] if received is None else ["received"]
    return _descend(groups, above, block_levels).select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root",
                                          "path", *kept)


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)


def root_from_path(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and its path lead to. It is the dataset's root only if neither was changed."""
    def parent(node, step):
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(path, F.col(leaf), parent)
