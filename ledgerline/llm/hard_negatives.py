"""Hard negatives for contrastive training: rows of another label that are nearly as similar as the positives.

Rows are kept in a multiway tree. Each node has a few split points, and every row below it belongs to the nearest
one, so subtrees are separated by hyperplanes. A node also stores, for each pair of split point and subtree, the range
of distances between them. Scores are inner products; one further component puts all rows on a sphere, where a
window of scores is a ring of distances around the query. A subtree is left out when its stored range shows that no
row of it can lie in the ring. All rows of the remaining leaves are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerline.llm.bit_sliced_search import integer_vector
from ledgerline.llm.common import stored

#: Split points of a node.
FANOUT = 8
#: Rows that a leaf should have, and most leaves: the tree stays small enough to travel with every task. Leaves of a
#: larger input, and those around a vector that is repeated often, are searched in blocks of this many rows.
LEAF_ROWS = 16_384
MOST_LEAVES = 512
#: Rows from which the split points are chosen. Every row is in the index.
SAMPLE_ROWS = 8_192
#: Anchors that meet a block of rows at once.
GROUP_ANCHORS = 8_192
#: Scores are computed for so many anchors at a time.
SCORED_ANCHORS = 128

_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_ROUNDING = 1e-6


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 1)


class SplitTree:
    """The inner nodes of the tree. ``radius`` is the largest length of a row."""

    def __init__(self, sample: np.ndarray, leaves: int, radius: float):
        self.radius = radius
        self.points: list[np.ndarray] = []
        #: For each node and split point the node below it, or ``-1 - leaf``.
        self.below: list[list[int]] = []
        self.leaves = 0
        self._root = self._grow(np.unique(self.lifted(sample), axis=0), leaves)
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _grow(self, sample: np.ndarray, leaves: int) -> int:
        if leaves < 2 or len(sample) < 2:
            self.leaves += 1
            return -self.leaves
        # Each further split point is the sampled row farthest from those before it.
        points = sample[:1]
        nearest = _distances(sample, points)[:, 0]
        while len(points) < min(FANOUT, leaves, len(sample)):
            points = np.r_[points, sample[[nearest.argmax()]]]
            nearest = np.minimum(nearest, _distances(sample, points[-1:])[:, 0])
        node, owner = len(self.points), _distances(sample, points).argmin(1)
        self.points.append(points)
        self.below.append([])
        self.below[node] = [self._grow(sample[owner == i], round(leaves * (owner == i).mean())) for i in range(len(points))]
        return node

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with one more component, which gives all of them the length ``radius``."""
        return np.c_[rows, np.sqrt(np.maximum(self.radius ** 2 - (rows.astype(float) ** 2).sum(1), 0))]

    def leaf_of(self, rows: np.ndarray, seen: Callable | None = None) -> np.ndarray:
        """The leaf of each row. ``seen`` is told the distances to the split points of every node on the way."""
        leaf, rows, open_nodes = np.zeros(len(rows), np.int32), self.lifted(rows), [(self._root, np.arange(len(rows)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if node < 0:
                leaf[members] = -1 - node
            elif len(members):
                distances = _distances(rows[members], self.points[node])
                owner = distances.argmin(1)
                for i, below in enumerate(self.below[node]):
                    open_nodes.append((below, members[owner == i]))
                    if seen and (owner == i).any():
                        seen(node, i, distances[owner == i])
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and leaf, whether the leaf can hold rows with a score from ``low`` to ``high``."""
        squares = self.radius ** 2 + (anchors.astype(float) ** 2).sum(1)
        inner, outer = (np.sqrt(np.maximum(squares - 2.0 * score, 0)) for score in (high, low))
        slack = _ROUNDING * (np.sqrt(squares) + 1)
        reached = np.zeros((len(anchors), self.leaves), bool)
        anchors, open_nodes = np.c_[anchors, np.zeros(len(anchors))], [(self._root, np.arange(len(anchors)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if node < 0:
                reached[members, -1 - node] = True
            if node < 0 or not len(members):
                continue
            distances = _distances(anchors[members], self.points[node])
            for i, below in enumerate(self.below[node]):
                least, most = self.low[node][:, i], self.high[node][:, i]
                gap = np.maximum(least - distances, distances - most).max(1)
                possible = (gap <= (outer + slack)[members]) & ((distances + most).min(1) >= (inner - slack)[members])
                open_nodes.append((below, members[possible]))
        return reached


def _grown_tree(rows: DataFrame, count: int, radius: float) -> SplitTree:
    """Choose split points from a sample, then measure the distance ranges over all rows. The driver gets the sample and
    one range for each pair of split points in a node."""
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    tree = SplitTree(_matrix(sample), min(MOST_LEAVES, -(-count // LEAF_ROWS)), radius)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int, int], tuple[float, float]] = {}

        def seen(node: int, below: int, distances: np.ndarray) -> None:
            for point, (low, high) in enumerate(zip(distances.min(0), distances.max(0))):
                known = found.get((node, point, below), (low, high))
                found[node, point, below] = (min(low, known[0]), max(high, known[1]))

        for batch in batches:
            tree.leaf_of(_matrix(batch.column(0)), seen)
        keys = list(zip(*found)) or [(), (), ()]
        ranges = list(zip(*found.values())) or [(), ()]
        yield pa.record_batch([*(pa.array(k, pa.int32()) for k in keys), *(pa.array(r, pa.float64()) for r in ranges)],
                              names=["node", "point", "below", "low", "high"])

    if tree.points:
        ranges = rows.select("vector").mapInArrow(measure, "node int, point int, below int, low double, high double")
        for r in ranges.groupBy("node", "point", "below").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            tree.low[r["node"]][r["point"], r["below"]] = r["low"]
            tree.high[r["node"]][r["point"], r["below"]] = r["high"]
    return tree


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where that holds every integer that can occur."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1]
    return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64) if largest < 1 << 53 else anchors @ rows.T


def _search(index: DataFrame, tree: SplitTree, anchors: DataFrame, groups: int, same_label: bool, k: int,
            own_leaf: bool = False) -> DataFrame:
    """Up to ``k`` rows with the highest scores for every window of every anchor: ``anchor_id, positive_id, vec_id, score, rank``.

    ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``windows``, an array of ``positive_id, low, high``. Each anchor is sent to
    the leaves that its windows reach, or only to the leaf that it lies in itself.
    """
    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, windows = _matrix(batch.column("vector")), batch.column("windows").to_pylist()
            if own_leaf:
                leaves = [[leaf] for leaf in tree.leaf_of(vectors).tolist()]
            else:
                reached = tree.reached(vectors, np.array([min(w["low"] for w in own) for own in windows]),
                                       np.array([max(w["high"] for w in own) for own in windows]))
                leaves = [np.flatnonzero(r).tolist() for r in reached]
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=[*batch.schema.names, "leaves"])

    sent = (anchors.mapInArrow(visits, StructType([*anchors.schema, StructField("leaves", ArrayType(IntegerType()))])).withColumn("leaf", F.explode("leaves")).drop("leaves")
            .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")))
    blocks = index.groupBy("leaf").agg((F.max("block") + 1).alias("blocks"))
    sent = sent.join(F.broadcast(blocks), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    # At most MOST_LEAVES * groups pairs, each of which brings the rows of a leaf to a group of anchors.
    rows = index.join(sent.select("leaf", F.col("group").alias("for_group")).distinct(), "leaf")

    def best(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(others):
            ids, labels = (others[c].to_numpy() for c in ("vec_id", "label"))
            rows, anchors = (_matrix(t["vector"].combine_chunks()) for t in (others, own))
            windows, anchor_ids, anchor_labels = own["windows"].to_pylist(), own["vec_id"].to_pylist(), own["label"].to_pylist()
            for start in range(0, len(own), SCORED_ANCHORS):
                for i, scores in enumerate(_scores(rows, anchors[start:start + SCORED_ANCHORS]), start):
                    wanted = ((labels == anchor_labels[i]) == same_label) & (ids != anchor_ids[i])
                    for window in windows[i]:
                        at = np.flatnonzero(wanted & (scores >= window["low"]) & (scores <= window["high"]))
                        if len(at) > k:
                            least = np.partition(scores[at], len(at) - k)[len(at) - k]
                            at = at[scores[at] >= least]
                        at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                        found.append((np.full(len(at), anchor_ids[i]), np.full(len(at), window["positive_id"]), ids[at], scores[at]))
        columns = map(np.concatenate, zip(*found)) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "vec_id", "score"])

    found = sent.groupBy("leaf", "block", "group").cogroup(rows.groupBy("leaf", "block", "for_group")).applyInArrow(
        best, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    whose score is between ``low_percent`` and ``high_percent`` of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Scores are inner products of
    ``integer_vector``, below 2^56; ties go to the smaller id. There are fewer rows where fewer exist, and none for an anchor
    without a positive. Rows with a NULL id or label, or a vector that ``integer_vector`` rejects, take no part. Shorter vectors count as
    filled up with zeros. Of rows that share an id, the first by label and vector counts. Other columns are left out.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                             integer_vector(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
              .filter("vec_id is not null and label is not null and vector is not null")
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    usable = stored(usable, "negatives-rows")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, anchors, length, square = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(squares)).first()
    rows = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length or 0) - F.size("vector"))))
    tree = _grown_tree(rows, count, float(square or 0) ** 0.5)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(tree.leaf_of(_matrix(batch.column("vector"))), pa.int32())],
                                  names=[*batch.schema.names, "leaf"])

    index = stored(rows.mapInArrow(placed, StructType([*rows.schema, StructField("leaf", IntegerType())])), "negatives-leaves")
    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("blocks"))  # at most MOST_LEAVES rows
    index = stored(index.join(F.broadcast(blocks), "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "label", "vector", "is_anchor"), "negatives-index")

    groups = -(-anchors // GROUP_ANCHORS) or 1
    own = index.filter("is_anchor").select("vec_id", "label", "vector")
    index = index.drop("is_anchor")
    window = lambda positive, low, high: F.struct(positive.cast("long").alias("positive_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    # The anchor's own leaf gives a first bound: better positives elsewhere score at least as high as its last one.
    everything = own.withColumn("windows", F.array(window(F.lit(-1), F.lit(_LOWEST), F.lit(_HIGHEST))))
    bounds = (_search(index, tree, everything, groups, True, positives, own_leaf=True).filter(F.col("rank") == positives)
              .select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("bound")))
    bounded = own.join(bounds, "vec_id", "left").select("vec_id", "label", "vector", F.array(
        window(F.lit(-1), F.coalesce("bound", F.lit(_LOWEST)), F.lit(_HIGHEST))).alias("windows"))
    found = stored(_search(index, tree, bounded, groups, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")

    score = F.col("positive_score")
    windows = found.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(
        F.col("positive_id"), F.expr(f"({low_percent} * positive_score + 99) div 100"), F.expr(f"({high_percent} * positive_score) div 100"))).alias("windows"))
    result = _search(index, tree, own.join(windows, "vec_id"), groups, False, negatives)
    return result.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), score, F.col("score").alias("negative_score"))
