"""Near-duplicate documents by an exact Jaccard join on word shingles, vertically partitioned.

The order of all shingles (that of their hashes) is cut into fragments, and every shingle set is cut with
it. Fragments serve twice:

- *Candidates.* Two sets with a Jaccard similarity of at least 0.8 differ in at most a ninth of the sum of
  their sizes. Cut into more fragments than that, at least one fragment is the same in both. So documents
  meet only where a whole fragment agrees, which a passage shared by many documents does not bring about.
- *Counts.* For each candidate pair the overlap is counted fragment by fragment and summed.

Large groups of near copies are not compared pair by pair. Each document is first compared with one
other of its bucket; only documents that are still in different components are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stored, text_slices
from ledgerline.llm.connected_components import connected_components
from ledgerline.llm.shingles import Shingler, mix

#: Sizes are classed by powers of this ratio; sets of one class are cut into the same fragments.
CLASS_RATIO = 1.6
#: Fragments in which overlaps are counted.
COUNT_FRAGMENTS = 8
#: Hash slots of document ids by which texts are selected before a join.
ID_SLOTS = 1 << 22
#: Bits of the sketches that bound the difference of two sets from below: a short one for all documents of a bucket
#: and a finer one for the pairs that pass it. The finer one has at least one bit per shingle, so that it tells
#: long documents apart as well as short ones.
SKETCH_BITS = 512
FINE_SKETCH_BITS = 2048

_U = np.uint64


def _size_class(size: int) -> int:
    return int(np.log(size) / np.log(CLASS_RATIO) + 1e-9)


def fragment_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each non-empty fragment of a sorted shingle set.

    Linked sets share a key. They are cut as the class of the smaller one says, so a set is cut as its own class
    and, for a smaller partner, as the class before if 4/5 of its size lies there.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    keys = []
    for size_class in range(_size_class(-(-size * 4 // 5)), _size_class(size) + 1):
        # A set and a partner of up to 5/4 of its size differ in at most a quarter of the set's size.
        differing = int(np.ceil(CLASS_RATIO ** (size_class + 1))) // 4
        # Some to spare, since hashes leave some fragments of a set empty.
        fragments = differing + 3 + differing // 32 if differing else 1
        place = ((shingles >> _U(32)) * _U(fragments)) >> _U(32)
        starts = np.flatnonzero(np.diff(place, prepend=_U(fragments + 1)))
        salt = _U(size_class * 0x100000000)
        keys.append(mix(np.add.reduceat(mix(shingles), starts) + place[starts] + salt))
        if fragments - len(starts) >= fragments - min(differing, size // 4):
            # Perhaps the only fragments that agree are empty ones; these sets meet under a key of their own.
            keys.append(mix(np.array([salt + _U(fragments)], _U)))
    return np.concatenate(keys).view(np.int64)


def _sketch(shingles: np.ndarray, size: int) -> bytes:
    """Parity of the number of shingles that fall on each bit."""
    bits = np.bincount((shingles & _U(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _fine_bits(shingles: np.ndarray) -> int:
    """Length of a set's finer sketch, a power of two."""
    return max(FINE_SKETCH_BITS, 1 << len(shingles).bit_length())


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    seen: set[bytes] = set()
    for batch in batches:
        for start, end in text_slices(batch.column(1)):
            rows = batch.slice(start, end - start)
            sets = shingler(rows.column(1))
            set_keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            # A set that this task has met before needs no keys of its own: its copy leads to the same documents. Rows
            # without an id lead to none.
            keys = []
            for has_id, key, shingles in zip(rows.column(0).is_valid().to_pylist(), set_keys, sets):
                keys.append(fragment_keys(shingles if has_id and key not in seen else shingles[:0]))
                if has_id:
                    seen.add(key)
            sketches = [[np.frombuffer(_sketch(s, bits(s)), np.int64) for s in sets] for bits in (lambda s: SKETCH_BITS, _fine_bits)]
            lists = lambda parts: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                                           pa.array(np.concatenate(parts), pa.int64()))
            yield pa.record_batch([
                rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(set_keys, pa.binary()),
                lists(keys), *map(lists, sketches),
            ], names=["doc_id", "n_shingles", "set_key", "fragments", "sketch", "fine_sketch"])


def _counted_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    cuts = (np.arange(1, COUNT_FRAGMENTS, dtype=_U) * _U((1 << 64) // COUNT_FRAGMENTS))
    for batch in batches:
        for start, end in text_slices(batch.column(1)):
            rows = batch.slice(start, end - start)
            parts = [p.view(np.int64) for s in shingler(rows.column(1)) for p in np.split(s, np.searchsorted(s, cuts))]
            yield pa.record_batch([
                pa.array(np.repeat(rows.column(0).to_numpy(), COUNT_FRAGMENTS)),
                pa.array(np.tile(np.arange(COUNT_FRAGMENTS, dtype=np.int32), len(rows))),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                         pa.array(np.concatenate(parts))),
            ], names=["doc_id", "fragment", "shingles"])


def _may_link(n: Column, other_n: Column, differing_bits: Column) -> Column:
    """False only for pairs below the similarity: sizes too far apart, or sketches that differ in more bits
    than linked sets differ in shingles."""
    return (5 * F.least(n, other_n) >= 4 * F.greatest(n, other_n)) & (9 * differing_bits <= n + other_n)


def _differing_bits(sketch: str, other: str) -> Column:
    """Bits in which two short sketches differ."""
    return F.expr(" + ".join(f"bit_count({sketch}[{i}] ^ {other}[{i}])" for i in range(SKETCH_BITS // 64)))


def _differing_fine_bits(sketch: str, other: str) -> Column:
    """Bits in which two finer sketches differ. Of sets of similar size, one sketch may be twice as long as the
    other; its halves, one laid over the other, are the sketch of half the length."""
    width = F.least(F.size(sketch), F.size(other))
    word = lambda column, i: F.get(column, i).bitwiseXOR(F.coalesce(F.get(column, i + width), F.lit(0)))
    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), lambda total, i: total + F.bit_count(
        word(sketch, i).bitwiseXOR(word(other, i))))


def _linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose similarity is at least 0.8."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_size"),
                                        F.col("fine_sketch").alias(f"{name}_sketch"))
    pairs = stored(stored(pairs, "ngram-candidates").join(side("a"), "a").join(side("b"), "b").filter(_may_link(
        F.col("a_size"), F.col("b_size"), _differing_fine_bits("a_sketch", "b_sketch"))).select("a", "b", "a_size", "b_size"), "ngram-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select(F.col("b").alias("doc_id"))).distinct()
    # Texts are long, so most others are left out before the join moves any. The table for that has ID_SLOTS rows at most.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    near = texts.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    fragments = stored(near.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(
        _counted_fragments, "doc_id long, fragment int, shingles array<long>"), "ngram-fragments")
    overlaps = (pairs.join(fragments.withColumnsRenamed({"doc_id": "a", "shingles": "a_shingles"}), "a")
                .join(fragments.withColumnsRenamed({"doc_id": "b", "shingles": "b_shingles"}), ["b", "fragment"])
                .select("a", "b", "a_size", "b_size",
                        F.size(F.array_intersect("a_shingles", "b_shingles")).alias("overlap")))
    return (overlaps.groupBy("a", "b", "a_size", "b_size").agg(F.sum("overlap").alias("overlap"))
            .filter("100 * overlap >= 80 * (a_size + b_size - overlap)").select("a", "b"))


def near_duplicate_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.8 or more of their five-word shingle sets.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's set and the smallest id that can be
    reached over links, its own included. NULL texts and texts without words have no shingles and are linked
    with nothing. Rows that share an id count as one document for the links of all of them; a row with a NULL id
    gets the component of documents with the same shingles, if any. Other columns are left out.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    features = stored(texts.mapInArrow(_features, "doc_id long, n_shingles long, set_key binary, fragments array<long>, "
                                                  "sketch array<long>, fine_sketch array<long>"), "ngram-features")
    # Documents with equal sets form one class, known by its smallest id; only classes are compared.
    classes = stored(features.filter("set_key is not null and doc_id is not null")
                     .groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "ngram-classes")
    class_of = features.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id")
    sketches = features.select("doc_id", "n_shingles", "sketch", "fine_sketch").dropDuplicates(["doc_id"])

    # Buckets: classes that agree in a whole fragment. Most fragments occur once and end here.
    bucket = Window.partitionBy("key")
    shared = lambda rows, name: rows.withColumns({"pivot": F.min(name).over(bucket), "last": F.max(name).over(bucket)}).filter("pivot < last")
    met = stored(shared(features.filter("doc_id is not null").select("doc_id", F.explode("fragments").alias("key")), "doc_id")
                 .select("key", "doc_id"), "ngram-fragment-keys")
    # Near copies share many fragments, so many buckets have the same members. One of them is enough; its key is a
    # hash of the members.
    together = F.xxhash64(F.bit_xor(F.xxhash64("doc_id")).over(bucket), F.count("doc_id").over(bucket), "pivot", "last")
    buckets = stored(shared(met.join(class_of, "doc_id").select("key", F.col("class_id").alias("doc_id")).distinct(), "doc_id")
                     .select(together.alias("key"), "pivot", "doc_id").groupBy("key", "pivot", "doc_id").agg(F.count(F.lit(1)).alias("fragments")),
                     "ngram-buckets")
    seen = stored(sketches.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "ngram-sketches")
    # Each document is first compared with the one that leads most of its buckets.
    first = (buckets.filter("pivot < doc_id").groupBy("doc_id", "pivot").agg(F.sum("fragments").alias("fragments"))
             .groupBy(F.col("doc_id").alias("b")).agg(F.max(F.struct("fragments", "pivot"))["pivot"].alias("a")))
    links = stored(_linked(first, seen, texts), "ngram-links")
    found = connected_components(links)

    # Buckets that still hold several components: compare all pairs of different components. The largest
    # component of a bucket is compared with the others, never with itself.
    labelled = stored(buckets.join(found, buckets["doc_id"] == found["node"], "left")
                      .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
                      .join(seen.drop("fine_sketch"), "doc_id"), "ngram-labelled")
    largest = (labelled.groupBy("key", "component").count()
               .groupBy("key").agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("components"))
               .filter("components > 1").select("key", F.col("top.component").alias("largest")))
    open_rows = labelled.join(largest, "key")
    side = lambda name: open_rows.select("key", "largest", *(F.col(c).alias(f"{name}_{c}") for c in (
        "doc_id", "component", "n_shingles", "sketch")))
    rest = (side("a").filter("a_component != largest").join(side("b").drop("largest"), "key")
            .filter((F.col("a_component") != F.col("b_component"))
                    & ((F.col("b_component") == F.col("largest")) | (F.col("a_doc_id") < F.col("b_doc_id")))
                    & _may_link(F.col("a_n_shingles"), F.col("b_n_shingles"), _differing_bits("a_sketch", "b_sketch")))
            .select(F.least("a_doc_id", "b_doc_id").alias("a"), F.greatest("a_doc_id", "b_doc_id").alias("b")).distinct())
    more = _linked(rest, seen, texts)
    components = connected_components(links.unionAll(more))

    labels = classes.join(components, classes["class_id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return features.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_components(read_documents(spark, tables_dir))
