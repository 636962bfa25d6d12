"""Shards of nearly equal size that never separate copies of a text.

Texts are put in the order of a hash, so copies are neighbours. This sequence of groups is cut into
contiguous shards: binary search finds the smallest capacity with which filling shard after shard, each
as far as it goes, still ends within the number of shards. The cuts follow from that capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stored

#: The hash range is divided into this many slots, each with whole groups of equal texts. Their sizes
#: are all that leaves the cluster, so the search is equally cheap for any number of documents.
HASH_SLOTS = 1 << 16
#: Rows of a shard are numbered in so many independent parts.
NUMBERING_PARTS = 4096


def smallest_capacity(ends: Sequence[int], first: int, shards: int) -> int:
    """Smallest size limit under which the groups from ``first`` on fit into ``shards`` contiguous shards.

    ``ends`` are running totals: group i has size ``ends[i + 1] - ends[i]``.
    """
    def fits(capacity: int) -> bool:
        at = first
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(ends) - 1

    low, high = 0, ends[-1] - ends[first]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Index of the first group of each shard but the first one.

    The largest shard is as small as possible. After each cut the search is repeated for the rest, so the
    later shards are as even as they can be, too, instead of leaving the slack to the last.
    """
    ends = [0, *accumulate(sizes)]
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        at = bisect_right(ends, ends[at] + smallest_capacity(ends, at, left)) - 1
        cuts.append(at)
    return cuts


def shard_expression(slot: Column, sizes: dict[int, int], shards: int) -> Column:
    """Shard of each hash slot, given the total size per slot.

    A slot above the mean shard size (one text with very many copies) gets a shard of its own, and the
    others share the remaining shards in their order.
    """
    rest, alone = dict(sizes), []
    while rest and len(alone) < shards - 1:
        largest = max(rest, key=lambda s: (rest[s], -s))
        if rest[largest] * (shards - len(alone)) <= sum(rest.values()):
            break
        alone.append(largest)
        del rest[largest]
    order = sorted(rest)
    cuts = contiguous_cuts([rest[s] for s in order], shards - len(alone))
    shard = F.lit(len(alone))
    for cut in cuts:
        if cut < len(order):
            shard = shard + (slot >= order[cut]).cast("int")
    for number, own in enumerate(alone):
        shard = F.when(slot == own, number).otherwise(shard)
    return shard


def balanced_shards(documents: DataFrame, shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to a shard and a position in it.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the UTF-8 size of the text plus 1 (1 for a
    NULL text; all NULL texts count as copies of each other). ``slot`` numbers the rows of each shard from 0
    without gaps, in an order that depends only on the rows. A shard stays empty when there are fewer
    different texts than shards. Other columns are left out.
    """
    text = F.col(text_col).cast("string")
    rows = stored(documents.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(HASH_SLOTS)).cast("int").alias("hash_slot")), "balanced-shards")
    sizes = {r["hash_slot"]: r["size"] for r in rows.groupBy("hash_slot").agg(F.sum("size").alias("size")).collect()}
    placed = rows.withColumn("shard", shard_expression(F.col("hash_slot"), sizes, shards)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "hash_slot"), F.lit(NUMBERING_PARTS)).cast("int"))
    # Positions: within its part, plus the rows of the shard's earlier parts.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("position", inside).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("position") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with nearly equal bytes.

    ``law`` names what the shards keep equal; ``grown_shard`` is NULL because cuts by size move when a
    shard is added.
    """
    return balanced_shards(read_documents(spark, tables_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
