"""Connected components of a graph held in a DataFrame.

Each task first contracts the edges in its partition. Components that span partitions are merged by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), which need few iterations even for long chains and never collect a component in one
task. The edges of a large component converge on a few nodes, so both joins salt their hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.operators.joins import estimated_bytes, join_lookup
from shiftcost.session import shuffle_partitions
from shiftcost.sources.scratch import Scratch

_POINTER_SCHEMA = "node bigint, parent bigint"
_STORED_BYTES_PER_TASK = 4 << 20


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, scratch: Scratch | None = None
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the lowest reachable node id."""
    scratch = scratch or Scratch(edges.sparkSession)
    pointers = _orient_edges(edges, src_col, dst_col)
    while True:
        pointers = scratch.keep(
            _partition_edges(pointers).mapInArrow(_contract_edges, _POINTER_SCHEMA)
        )
        if _is_star_forest(pointers):
            break
        pointers = _small_star(scratch.keep(_large_star(pointers)))
    roots = pointers.select(F.col("parent").alias("node"), "parent").distinct()
    return pointers.unionByName(roots).withColumnRenamed("parent", "component")


def lowest_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each of ``0 .. num_nodes - 1`` via the given edges."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        endpoints = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _partition_edges(pointers: DataFrame) -> DataFrame:
    """Make partitions as large as a task can hold, since contraction is local to a partition."""
    num_partitions = estimated_bytes(pointers) // _STORED_BYTES_PER_TASK + 1
    is_small = num_partitions < shuffle_partitions(pointers.sparkSession)
    return pointers.repartition(num_partitions) if is_small else pointers.distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with pointers to the lowest node in each local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, index = np.unique(np.hstack(endpoints), return_inverse=True)
    parents = nodes[lowest_reachable(len(nodes), *index.reshape(2, -1))]
    is_child = parents != nodes
    yield pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient each edge from the higher ``node`` to the lower ``parent``, dropping self-loops."""
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )


def _lowest_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its parent's lowest parent, if there is one."""
    grandparents = _lowest_parents(pointers).withColumnRenamed("node", "parent")
    return join_lookup(
        pointers, grandparents, ["parent"], "left", spread_by=["node"]
    ).select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Link each node and its other parents to that node's lowest parent."""
    source = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_lookup(
        pointers, _lowest_parents(pointers), ["node"], spread_by=["parent"]
    ).select(source.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and is not itself a parent."""
    nodes = pointers.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "member")
    )
    stats = nodes.groupBy("member").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return stats.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
