"""Following parent links to the root of each chain, in a logarithmic number of joins.

Pointer jumping: every linked node points at its parent; in each round a
node whose target is itself linked jumps to where the target points, doubling
the links it has covered, until every node points at a root.  A chain of
length D is resolved in about log2(D) rounds, each one shuffle join of the
linked nodes; each round's state is checkpointed to cut the lineage, and a
hot parent is split by adaptive skew-join handling.

Nodes still unresolved after the chains could have ended lie on, or lead
into, a cycle.  They are walked link by link while carrying the ids they
visited, and stop at the first id that repeats; cycles are rare, so this
walk touches few rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.session import checkpoint_root


def _persist(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Resolve ``nodes(id, parent)`` (unique ``id``) into id, root_id, depth, dangling.

    A node is a root when it has no parent, or when its parent is not an id
    (a dangling link: ``dangling`` is then true for its whole chain).
    ``depth`` counts the links followed.  A walk that meets an id again ends
    there: that id is its root.
    """
    present = nodes.select(F.col("id").alias("_pid"))
    linked = nodes.join(present, nodes["parent"] == present["_pid"], "left")
    has_parent = F.col("_pid").isNotNull()
    base = linked.select(
        "id",
        F.when(has_parent, F.col("parent")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (F.col("parent").isNotNull() & ~has_parent).alias("dangling"),
        "parent",
    )
    base = _persist(base)
    roots = base.where(F.col("ptr").isNull()).select("id", "dangling")

    state = _persist(base.where(F.col("ptr").isNotNull()).select("id", "ptr", "dist"))
    n_linked = state.count()
    limit = math.ceil(math.log2(n_linked + 1)) + 1 if n_linked else 0
    for _ in range(limit):
        target = state.select(F.col("id").alias("_tid"), F.col("ptr").alias("_tptr"), F.col("dist").alias("_tdist"))
        stepped = _persist(
            state.join(target, state["ptr"] == target["_tid"], "left").select(
                "id",
                F.coalesce("_tptr", "ptr").alias("ptr"),
                (F.col("dist") + F.coalesce("_tdist", F.lit(0))).alias("dist"),
                F.col("_tid").isNotNull().alias("_moved"),
            )
        )
        state = stepped.drop("_moved")
        if stepped.where("_moved").isEmpty():
            break

    resolved = state.join(
        roots.select(F.col("id").alias("ptr"), "dangling"), "ptr"
    ).select("id", F.col("ptr").alias("root_id"), F.col("dist").cast("int").alias("depth"), "dangling")
    at_roots = roots.select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"), "dangling")
    result = at_roots.unionByName(resolved)
    in_cycles = state.join(roots.select(F.col("id").alias("ptr")), "ptr", "left_anti").select("id")
    if not in_cycles.isEmpty():
        result = result.unionByName(_walk_cycles(in_cycles, base))
    return result


def _walk_cycles(start: DataFrame, base: DataFrame) -> DataFrame:
    """Walk the nodes in ``start`` one link at a time until an id repeats."""
    links = base.select(F.col("id").alias("_at"), F.col("ptr").alias("_next"))
    walk = _persist(start.select("id", F.col("id").alias("cur"), F.lit(0).alias("depth"),
                                 F.array(F.col("id")).alias("seen")))
    done = []
    while walk.count():
        step = walk.join(links, walk["cur"] == links["_at"]).select(
            "id", F.col("_next").alias("cur"), (F.col("depth") + 1).alias("depth"), "seen",
            F.array_contains("seen", F.col("_next")).alias("_repeat"),
        )
        step = _persist(step)
        done.append(step.where("_repeat").select("id", F.col("cur").alias("root_id"), "depth"))
        walk = _persist(step.where(~F.col("_repeat")).select(
            "id", "cur", "depth", F.array_append("seen", F.col("cur")).alias("seen")
        ))
    out = base.sparkSession.createDataFrame([], "id string, root_id string, depth int, dangling boolean")
    for part in done:
        out = out.unionByName(part.select("id", "root_id", F.col("depth").cast("int"), F.lit(False).alias("dangling")))
    return out
