"""Which conversations begin alike: a trie of their turns, with totals.

Each distinct sequence of first turns is a node below the sequence without
its last turn.  What is shared there needs to be computed only once when
all conversations are run through a model, so every node also gets totals
over its whole subtree.

Totals come from a centroid decomposition.  Taking out the node that leaves
no part with more than half the rows splits a component; the total of what
hung below it goes to the nodes on the way up to the component's top, and
the parts are split in turn.  So a chain of a million turns takes about
twenty steps, not a million.  Spark splits the large components; one that
is small enough is finished within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.arrays import whole_runs
from tidepool.llm.workspace import Workspace, small

#: Rows below a component's top up to which one task finishes it.
TASK_ROWS = 65_536
#: Turn numbers, and places, that are ordered in one group.
SLICE = 1_024

NODE = ["conv_id", "depth"]
TOP = ["top_conv_id", "top_depth"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, length, role, text``: the place of each turn, from
    1 on, and the number of turns of its conversation.

    Turns are ordered by turn (nulls first), then role and text; a null role
    or text counts as empty, and repeated rows are turns of their own.  Rows
    without a conv_id are left out.  A long conversation is ordered in
    slices of its turn numbers.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-1 << 60)).alias("slice"))
    sizes = said.groupBy("conv_id", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    inside = Window.partitionBy("conv_id", "slice").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return said.withColumn("place", F.row_number().over(inside)).join(sizes, ["conv_id", "slice"]).select(
        "conv_id", (F.col("place") + F.col("before")).alias("place"), "length", "role", "text")


def _prefixes(work: Workspace, turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, length, chars, key, above`` for each first d turns
    of each conversation, d = 0 included.

    ``key`` names the sequence by 128 bits: a turn's hash covers its place,
    role and text, and a sequence has the exclusive or of its turns' hashes.
    ``above`` is the key without the last turn.
    """
    own = lambda seed: F.xxhash64(F.lit(seed), "place", "role", "text")
    turned = work.keep(number_turns(turns).select(
        "conv_id", "place", "length", F.length("text").cast("long").alias("chars"), own(1).alias("a"), own(2).alias("b"),
        F.floor(F.col("place") / SLICE).alias("slice")), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = turned.where(F.col("length") >= SLICE).groupBy("conv_id", "slice").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "slice", F.bit_xor("a").over(earlier).alias("from_a"), F.bit_xor("b").over(earlier).alias("from_b"))
    so_far = Window.partitionBy("conv_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    key = lambda c: F.bit_xor(c).over(so_far)
    keyed = turned.select("*", key("a").alias("key_a"), key("b").alias("key_b")).join(carried, ["conv_id", "slice"], "left")
    full = lambda c: F.col(f"key_{c}").bitwiseXOR(F.coalesce(f"from_{c}", F.lit(0)))
    keyed = keyed.select("conv_id", F.col("place").alias("depth"), "length", "chars",
                         F.struct(full("a").alias("a"), full("b").alias("b")).alias("key"),
                         F.struct(full("a").bitwiseXOR(F.col("a")).alias("a"),
                                  full("b").bitwiseXOR(F.col("b")).alias("b")).alias("above"))
    starts = turned.where("place = 1").select("conv_id", "length")
    if conversations is not None:
        starts = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")) \
            .withColumn("length", F.lit(0).cast("long")).unionByName(starts).groupBy("conv_id").agg(F.max("length").alias("length"))
    zero = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return keyed.unionByName(starts.select("conv_id", F.lit(0).cast("long").alias("depth"), "length",
                                           F.lit(0).cast("long").alias("chars"), zero.alias("key"),
                                           F.lit(None).cast("struct<a:long,b:long>").alias("above")))


def subtree_totals(depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node's subtree, by centroids.

    Nodes come in the order of a walk from the tops of their trees, each
    before what is below it; ``depth`` counts from the top of the tree, and
    ``weight`` is anything positive summed over the node's subtree.
    """
    out, weight, alone = np.zeros_like(values), weight.copy(), np.ones(len(depth), bool)
    tops = np.flatnonzero(depth == 0)
    todo = [np.arange(a, b) for a, b in zip(tops, np.append(tops[1:], len(depth)))]
    while todo:
        nodes = todo.pop()
        if len(nodes) < 2:
            continue
        d, w = depth[nodes], weight[nodes]
        at = int(np.flatnonzero(2 * w > w[0])[-1])
        after = np.flatnonzero(d[at + 1:] <= d[at])
        end = at + 1 + int(after[0]) if len(after) else len(nodes)
        # A node on the way up is higher than all between it and the centroid.
        back = d[at::-1]
        path = nodes[at - np.flatnonzero(np.append(True, back[1:] < np.minimum.accumulate(back)[:-1]))]
        out[path] += values[nodes[at:end]].sum(axis=0)
        weight[path[1:]] -= w[at]
        alone[path[0]] = False
        below = nodes[at + 1:end]
        cuts = np.append(np.flatnonzero(d[at + 1:end] == d[at] + 1), len(below))
        todo += [below[a:b] for a, b in zip(cuts, cuts[1:])]
        todo.append(np.concatenate([nodes[:at], nodes[end:]]))
    out[alone] += values[alone]
    return out


def _walk(parent: np.ndarray) -> np.ndarray:
    """Nodes in the order of a walk from the tops (parent -1)."""
    order = np.argsort(parent, kind="stable")
    starts = np.searchsorted(parent[order], np.arange(-1, len(parent) + 1))
    order, starts, walk = order.tolist(), starts.tolist(), []
    todo = order[:starts[1]][::-1]
    while todo:
        node = todo.pop()
        walk.append(node)
        todo += order[starts[node + 1]:starts[node + 2]]
    return np.array(walk, np.int64)


def _finish(components: DataFrame, values: list[str]) -> DataFrame:
    """Finish whole components, each within a task."""
    totals = [f"total_{v}" for v in values]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, TOP):
            column = lambda c: run.column(c).to_numpy()
            # A conversation names at most one node of each depth.
            _, conversation = np.unique(np.concatenate([column("conv_id"), run.column("parent_conv_id").fill_null(0).to_numpy()]),
                                        return_inverse=True)
            depth, own = column("depth"), conversation[:run.num_rows]
            name = lambda conv, deep: conv * (int(depth.max()) + 2) + deep + 1
            names, up = name(own, depth), name(conversation[run.num_rows:], depth - 1)
            order = np.argsort(names)
            inner = depth > column("top_depth")
            parent = np.where(inner, order[np.searchsorted(names[order], up) % len(order)], -1)
            walk = _walk(parent)
            found = subtree_totals((depth - column("top_depth"))[walk], column("weight")[walk],
                                   np.column_stack([column(v) for v in values])[walk])
            for i, total in enumerate(totals):
                sums = np.empty(run.num_rows, np.int64)
                sums[walk] = found[:, i]
                run = run.set_column(run.schema.get_field_index(total), total, pa.array(column(total) + sums))
            yield from run.to_batches()

    return components.repartition(*TOP).sortWithinPartitions(*TOP).mapInArrow(finish, components.schema)


def add_totals(work: Workspace, tree: DataFrame, paths: DataFrame, values: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``tree`` with ``total_<v>``, the sum over the subtree, for each long
    column v of ``values``.

    A node of ``tree`` is named by conv_id, its smallest conversation, and
    depth; it has parent_conv_id, null at the top, and ``weight``: one for
    itself and each longer prefix, counted for every conversation.
    ``paths`` names the node (``node``) of every conversation at every depth,
    and the node above (``above``).
    """
    totals, sums = [f"total_{v}" for v in values], [f"sum_{v}" for v in values]
    root = tree.where("depth = 0").first()
    top = {"top_conv_id": root.conv_id if root else None, "top_depth": 0}
    left = tree.withColumns({c: F.lit(v).cast("long") for c, v in (top | dict.fromkeys(totals, 0)).items()})
    columns, done, ready = left.columns, [], []
    while True:
        # At most one component for every task_rows rows is this large.
        large = work.keep(left.where((F.col("weight") > task_rows) & (F.col("conv_id") == F.col("top_conv_id")) &
                                     (F.col("depth") == F.col("top_depth"))).select(*TOP, F.col("weight").alias("whole")), "large")
        if large.isEmpty():
            break
        ready.append(left.join(small(large), TOP, "left_anti"))
        inside = left.join(small(large), TOP)
        heavy = inside.where(2 * F.col("weight") > F.col("whole")).groupBy(*TOP).agg(
            F.max(F.struct("depth", "conv_id", "weight")).alias("c"))
        centroids = small(work.keep(heavy.select(*TOP, F.col("c.conv_id").alias("c_conv_id"), F.col("c.depth").alias("c_depth"),
                                                 F.col("c.weight").alias("c_weight")), "centroids"))
        way_up = paths.withColumnRenamed("conv_id", "c_conv_id").join(centroids, "c_conv_id").where(
            "depth between top_depth and c_depth").select(F.col("node").alias("conv_id"), "depth", F.lit(True).alias("on_path"))
        parts = inside.drop("whole").join(centroids, TOP)
        higher = parts.where("depth <= c_depth").join(way_up, NODE, "left").withColumn("below", F.lit(None).cast("long"))
        # The node just below the centroid, for what hangs there.
        steps = paths.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("below"),
                                                "above")
        lower = parts.where("depth > c_depth").join(steps, ["conv_id", "c_depth"]).withColumns({
            "below": F.when(F.col("above") == F.col("c_conv_id"), F.col("below")),
            "on_path": F.lit(None).cast("boolean")}).drop("above")
        split = work.keep(higher.unionByName(lower), "split")
        here = (F.col("conv_id") == F.col("c_conv_id")) & (F.col("depth") == F.col("c_depth"))
        hanging = small(work.keep(split.where(F.col("below").isNotNull() | here).groupBy(*TOP).agg(
            *[F.sum(v).alias(s) for v, s in zip(values, sums)]), "hanging"))
        moved = split.join(hanging, TOP).withColumns(
            {t: F.col(t) + F.when(F.col("on_path"), F.col(s)).otherwise(0) for t, s in zip(totals, sums)})
        done.append(moved.where(here).select(columns))
        left = work.keep(moved.where(~here).withColumns({
            "weight": F.when(F.col("on_path"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")),
            "top_conv_id": F.coalesce("below", "top_conv_id"),
            "top_depth": F.when(F.col("below").isNotNull(), F.col("c_depth") + 1).otherwise(F.col("top_depth"))}).select(columns), "left")
    for part in ready:
        left = left.unionByName(part)
    out = _finish(left, values)
    for part in done:
        out = out.unionByName(part)
    return out.drop(*TOP)


def _digests(ends: DataFrame) -> DataFrame:
    """``node, depth, ends_sha256``: SHA-256 of the conv_ids of each node, in
    order and joined by commas.

    Ids are joined in short pieces first, and a task reads these one after
    the other, so a node may have any number of them.
    """
    pieces = ends.groupBy("node", "depth", F.shiftright("conv_id", 8).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found: list[tuple] = []
            for *name, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if name == node:
                    state.update(b",")
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            if found:
                yield pa.record_batch(dict(zip(("node", "depth", "ends_sha256"), zip(*found))))
        if node:
            yield pa.record_batch({"node": [node[0]], "depth": [node[1]], "ends_sha256": [state.hexdigest()]})

    return pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "piece").select("node", "depth", "ids") \
        .mapInArrow(digest, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; :func:`number_turns` says how
    they are ordered.  ``conversations`` may name more conversations by
    conv_id: those without any turn are members of the root only.  Other
    columns are ignored, and without conversations there are no rows.

    Returns, as long: ``conv_id``, the smallest conversation that begins so;
    ``depth``, the number of turns; ``parent_conv_id``, that of the node above
    (null for the root); ``n_convs``, how many conversations begin so;
    ``n_children``; ``n_leaves``, childless nodes in the subtree, itself
    included; ``saved_tokens``, the characters that need not be read again if
    each node of the subtree is read once for all its conversations; and
    ``ends_sha256``, the digest of the ids of the conversations that end here.
    """
    work = Workspace(turns.sparkSession, "trie")
    prefixes = work.keep(_prefixes(work, turns, conversations), "prefixes")
    nodes = work.keep(prefixes.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("above").alias("above"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("key")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tree = work.keep(nodes.join(children, ["depth", "key"], "left").join(parents, ["depth", "above"], "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "weight",
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "tree")
    names = tree.select("depth", "key", F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("above"))
    paths = work.keep(prefixes.drop("above").join(names, ["depth", "key"]).select("conv_id", "depth", "length", "node", "above"), "paths")
    ends = _digests(paths.where("depth = length")).withColumnRenamed("node", "conv_id")
    return add_totals(work, tree.drop("key"), paths, ["leaf", "saved"], task_rows).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("total_leaf").alias("n_leaves"),
        F.col("total_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
