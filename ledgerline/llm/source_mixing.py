"""Mixing sources to target shares of words.

Each source gets a target by its weight. Every document of a source is taken as many whole times as the
target holds the whole source. What is missing is filled by Pareto sampling: documents are ranked by
random odds divided by their odds of being included, and taken in that order. Those that no longer fit are passed
over, until none fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_documents, stored, word_count

#: A source contributes at most this many times its own size.
MOST_REPEATS = 3
#: Ranks of a source are divided into so many bins; only the one in which the target is reached is sorted.
RANK_BINS = 4096
#: Documents under this many words carry little context; their odds fall in proportion.
FULL_ODDS_WORDS = 50


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order (NULL last) weigh 1, 2, 3, 1, 2, 3 and so on, and share the total size by
    weight. None gets more than ``MOST_REPEATS`` times its size; what it leaves goes to the others by weight.
    """
    limit = F.col("source_size") * F.lit(float(MOST_REPEATS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    # Sources reach their limit in the order of limit / weight. With the first ones at their limits, the others
    # share the rest at one rate; the right rate is the first that stays below the next source's limit.
    order = (F.col("fill"), F.col("source").asc_nulls_last())
    until = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (weighed.withColumn("fill", limit / F.col("weight"))
            .withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(until), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("place", F.row_number().over(Window.orderBy(*order)))
            .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("fill"), F.struct("place", "rate")))
                        .over(everything)["rate"])
            .withColumn("target", F.least(limit, F.coalesce(F.col("rate") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def _rank(seed: int) -> Column:
    """Pareto rank mapped to 0..1: random odds over inclusion odds, q, as q / (1 + q).

    The inclusion odds are those of the source's missing share, times the document's preference. The first
    factor is the same for all documents of a source and so leaves their order as it is.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    preference = F.least(F.lit(1.0), F.greatest(F.col("size"), F.lit(1)) / float(FULL_ODDS_WORDS))
    odds = chance / (1 - chance) / preference
    return odds / (1 + odds)


def _next_stretch(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """The next documents of each source that are taken in a row: ``source, gap, after, until, left``.

    Of the documents ranked behind ``after``, those of at most ``gap`` words are taken up to the rank ``until``; the next
    one would exceed the gap, of which ``left`` words remain. Sources in which nothing fits have no row.
    """
    same_source = F.col("l.source").eqNullSafe(F.col("r.source"))
    fitting = (ranked.alias("l").join(gaps.alias("r"), same_source).filter("words <= gap and (after is null or rank > after)")
               .select("l.*", "r.gap", "r.after"))
    # The bin in which a source's running total passes the gap, and the total and the last rank before that bin.
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (fitting.groupBy("source", "gap", "after", "bin").agg(F.sum("words").alias("words"), F.max("rank").alias("top"))
            .withColumns({"before": F.coalesce(F.sum("words").over(earlier), F.lit(0)), "passed": F.max("top").over(earlier)})
            .filter("before < gap").groupBy("source").agg(F.max(F.struct("bin", "before", "passed", "gap", "after")).alias("cut"))
            .select("source", "cut.*"))
    # Within that bin, the last document that still fits.
    running = Window.partitionBy("source").orderBy("rank")
    last = (fitting.alias("l").join(bins.alias("r"), same_source & (F.col("l.bin") == F.col("r.bin")))
            .select("l.source", "l.rank", "l.words", "r.before", "r.gap")
            .withColumn("taken", F.col("before") + F.sum("words").over(running)).filter("taken <= gap")
            .groupBy("source").agg(F.max(F.struct("rank", "taken")).alias("last")))
    return bins.alias("l").join(last.alias("r"), same_source, "left").select(
        "l.source", "l.gap", "l.after", F.coalesce("r.last.rank", "l.passed").alias("until"),
        (F.col("l.gap") - F.coalesce("r.last.taken", "l.before")).alias("left"))


def mix_sources(documents: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words (0 for a NULL text). Documents without words are taken as often as the whole
    source is, and never to fill up. Rows that share an id and size are taken alike. The result depends only
    on the rows and the seed. Other columns are left out.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = stored(rows.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("words", F.col("size") * F.col("rows")), "source-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("words").alias("source_size")))
                     .withColumn("whole", F.when(F.col("source_size") > 0, F.least(
                         F.lit(MOST_REPEATS), F.floor(F.col("target") / F.col("source_size")))).otherwise(0))
                     .withColumn("missing", F.when(F.col("whole") < MOST_REPEATS,
                                                   F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0)),
                     "source-targets")
    ranked = (rows.withColumn("rank", F.struct(_rank(seed).alias("p"), "doc_id", "size"))
              .withColumn("bin", F.floor(F.col("rank.p") * RANK_BINS)))

    # Each stretch takes at least one document, and the gap shrinks quickly, so a few stretches are enough.
    filling = ranked.filter("size > 0").select("source", "rank", "bin", "words")
    gaps = targets.select("source", F.col("missing").cast("double").alias("gap"),
                          F.lit(None).cast(ranked.schema["rank"].dataType).alias("after"))
    stretches = stored(_next_stretch(filling, gaps), "source-stretches")
    latest = stretches
    while not latest.isEmpty():
        latest = stored(_next_stretch(filling, latest.select("source", F.col("left").alias("gap"), F.col("until").alias("after"))),
                        "source-stretches")
        stretches = stretches.unionAll(latest)
    by_source = stretches.groupBy("source").agg(F.collect_list(F.struct("gap", "after", "until")).alias("stretches"))

    same_source = F.col("l.source").eqNullSafe(F.col("r.source"))
    plan = targets.alias("l").join(by_source.alias("r"), same_source, "left").select("l.*", "r.stretches")
    extra = F.exists("r.stretches", lambda s: (F.col("l.words") <= s["gap"]) & (F.col("l.rank") <= s["until"])
                     & (s["after"].isNull() | (F.col("l.rank") > s["after"])))
    return (ranked.alias("l").join(plan.alias("r"), same_source)
            .select("l.doc_id", "l.source", "l.size", "r.source_size", "r.target", "l.rows",
                    (F.col("r.whole") + F.coalesce((F.col("l.size") > 0) & extra, F.lit(False)).cast("long")).alias("copies"))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("rows", "row"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted, with its source's size and target."""
    return mix_sources(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
