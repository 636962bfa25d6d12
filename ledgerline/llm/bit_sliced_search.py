"""Exact top-k search by inner product over a bit-sliced index.

Vectors are kept in blocks. Each component (an attribute) is quantised to a few bits, and each bit of it is a
bitmap over the rows of the block. The scores of all rows are then sums of bitmaps, bit by bit with carries,
for a whole group of queries at once. The best rows are selected from the most significant bitmap of the sum
downwards. Quantising leaves an interval around each score, so every row that could still belong to the best
is scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.tables import read_table

#: Most rows of a block, which one task searches. Smaller tables are cut into ``LEAST_BLOCKS`` blocks, but not below ``SMALL_BLOCK_ROWS``.
BLOCK_ROWS = 65_536
LEAST_BLOCKS, SMALL_BLOCK_ROWS = 32, 4_096
#: Rows of one set of bitmaps and queries that are summed together: their sums should fit into a processor's cache.
#: Blocks with fewer rows take more queries at a time.
BITMAP_ROWS = 16_384
GROUP_QUERIES = 32
#: Bits kept of each component. More bits cost more sums, fewer leave more rows to be scored again.
SLICE_BITS = 6

_U = np.uint64
_FULL = _U(0xFFFFFFFFFFFFFFFF)


class BitSlicedBlock:
    """The bitmaps of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = int(vectors.min())
        self.shift = max(0, (int(vectors.max()) - low).bit_length() - SLICE_BITS)
        quantised = (vectors - low) >> self.shift
        rows = -(-len(vectors) // 64) * 64
        bits = np.zeros((vectors.shape[1], SLICE_BITS, rows), np.uint8)
        for bit in range(SLICE_BITS):
            bits[:, bit, :len(vectors)] = ((quantised >> bit) & 1).T
        #: slices[component, bit] is a bitmap, packed into words of 64 rows.
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(_U)
        self.present = np.packbits(np.arange(rows) < len(vectors), bitorder="little").view(_U)

    def _sum(self, queries: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of sum(|q| * value) for each query, lowest bit first. For a negative component of the query
        the value is complemented, which shifts the sum by a constant and keeps the order of the rows.

        Up to two bitmaps wait at each bit. A third one makes a full adder, which leaves their sum there and carries on."""
        weights = np.abs(queries)
        total_bits = int((weights.sum(1).max() * ((1 << SLICE_BITS) - 1))).bit_length()
        waiting = [[] for _ in range(total_bits)]
        free, shape = [], (len(queries), self.slices.shape[2])
        fresh = lambda: free.pop() if free else np.empty(shape, _U)

        def add(at: int, new: np.ndarray) -> None:
            while at < total_bits and len(waiting[at]) == 2:
                one, two = waiting[at]
                carry, half = fresh(), fresh()
                np.bitwise_and(one, two, out=carry)
                np.bitwise_xor(one, two, out=half)
                np.bitwise_and(half, new, out=one)
                np.bitwise_or(carry, one, out=carry)
                np.bitwise_xor(half, new, out=half)
                free.extend((one, two, new))
                waiting[at] = [half]
                at, new = at + 1, carry
            if at < total_bits:  # what is carried beyond the largest sum is empty
                waiting[at].append(new)

        value = np.empty(shape, _U)
        for component in range(queries.shape[1]):
            negative = np.where(queries[:, component] < 0, _FULL, _U(0))[:, None]
            weight = weights[:, component]
            counted = [(bit, np.where((weight >> bit) & 1, _FULL, _U(0))[:, None]) for bit in range(int(weight.max()).bit_length())]
            for at, bitmap in enumerate(self.slices[component]):
                np.bitwise_xor(bitmap, negative, out=value)
                for bit, mask in counted:
                    add(at + bit, np.bitwise_and(value, mask, out=fresh()))
        for at in range(total_bits):
            if len(waiting[at]) == 2:
                one, two = waiting[at]
                waiting[at] = [one ^ two]
                add(at + 1, one & two)
        return [bitmaps[0] if bitmaps else np.zeros(shape, _U) for bitmaps in waiting]

    def _candidates(self, total: list[np.ndarray], query: int, k: int, slack: int) -> np.ndarray:
        """Rows whose summed score is at least the k-th best one less ``slack``."""
        chosen, possible, best = np.zeros_like(self.present), self.present, 0
        for bit in range(len(total) - 1, -1, -1):
            above = possible & total[bit][query]
            if int(np.bitwise_count(chosen).sum()) + int(np.bitwise_count(above).sum()) >= k:
                possible = above
                best |= 1 << bit
            else:
                chosen = chosen | above
                possible = possible & ~total[bit][query]
        least = max(0, best - slack)
        greater, equal = np.zeros_like(self.present), self.present
        for bit in range(len(total) - 1, -1, -1):
            slice_ = total[bit][query]
            if least >> bit & 1:
                equal = equal & slice_
            else:
                greater = greater | (equal & slice_)
                equal = equal & ~slice_
        return np.flatnonzero(np.unpackbits((greater | equal).view(np.uint8), bitorder="little"))

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows that include its k best ones with all ties, and their exact scores."""
        total = self._sum(queries)
        k = min(k, len(self.vectors))
        for number, query in enumerate(queries):
            # Each component loses less than one quantum, times the query's weight.
            slack = int(np.abs(query).sum()) if self.shift else 0
            rows = self._candidates(total, number, k, slack)
            scores = self.vectors[rows] @ query
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            yield rows[keep], scores[keep]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Ids and vectors of neighbouring rows that have vectors of one length and are all queries or all not."""
    for batch in batches:
        lengths, asked = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "asked"))
        cuts = np.flatnonzero((np.diff(lengths) != 0) | (asked[1:] != asked[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(lengths)]):
            if start < end:
                rows = batch.slice(start, end - start)
                vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
                yield bool(asked[start]), rows.column("vec_id").to_numpy(), vectors.reshape(end - start, -1)


def _best_of_block(ids: np.ndarray, bitmaps: list[BitSlicedBlock], query_ids: np.ndarray, queries: np.ndarray, k: int,
                   own: int) -> pa.RecordBatch:
    """The ``k`` best rows of a block for each query. ``own`` is the most rows that a query may find under its own id."""
    found = zip(*(part.search(queries, k + own) for part in bitmaps))
    out = []
    for query_id, parts in zip(query_ids, found):
        rows = np.concatenate([rows + BITMAP_ROWS * number for number, (rows, _) in enumerate(parts)])
        scores = np.concatenate([scores for _, scores in parts])
        others = ids[rows] != query_id
        rows, scores = rows[others], scores[others]
        order = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(order), query_id), ids[rows][order], scores[order]))
    return pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component x as a double; NULL for a vector that is NULL or empty or has a
    component that is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row, exactly.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id and a row is no match for its own id.
    There are fewer than ``k`` rows when fewer exist. Vectors that ``integer_vector`` rejects and rows with a
    NULL id take no part, and only vectors of one length are compared. Scores must fit into 63 bits. Other
    columns are left out.
    """
    usable = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), integer_vector(F.col(vector_col)).alias("vector"),
                                   F.coalesce(is_query, F.lit(False)).alias("is_query"))
                    .filter("vec_id is not null and vector is not null").withColumn("length", F.size("vector")), "search-vectors")
    size = usable.count()
    blocks = max(-(-size // BLOCK_ROWS), min(LEAST_BLOCKS, -(-size // SMALL_BLOCK_ROWS)), 1)
    # The rows are dealt to blocks by a hash of their id, so blocks are of about equal size. Every block gets all queries:
    # they are few, while copies of the blocks for groups of queries would be many.
    columns = ("block", "length", "asked", "vec_id", "vector")
    rows = usable.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "asked": F.lit(False)})
    queries = usable.filter("is_query").withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asked": F.lit(True)})
    dealt = (rows.select(*columns).union(queries.select(*columns)).repartitionById(blocks, F.col("block"))
             .sortWithinPartitions("length", "asked").drop("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bitmaps = [], []
        for asked, new_ids, vectors in _runs(batches):
            if not asked:
                if bitmaps or (kept and kept[0][1].shape[1] != vectors.shape[1]):  # a new length begins
                    kept, bitmaps = [], []
                kept.append((new_ids, vectors))
                continue
            if not kept or kept[0][1].shape[1] != vectors.shape[1]:
                continue  # no row of the block has this length
            if not bitmaps:
                ids, block = np.concatenate([i for i, _ in kept]), np.concatenate([v for _, v in kept])
                kept = [(ids, block)]
                bitmaps = [BitSlicedBlock(block[at:at + BITMAP_ROWS]) for at in range(0, len(ids), BITMAP_ROWS)]
                own = int(np.unique(ids, return_counts=True)[1].max())
                group = GROUP_QUERIES * max(1, BITMAP_ROWS // len(ids))
            for at in range(0, len(new_ids), group):
                yield _best_of_block(ids, bitmaps, new_ids[at:at + group], vectors[at:at + group], k, own)

    best = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
