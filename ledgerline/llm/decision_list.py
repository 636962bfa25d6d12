"""Quality rules learned from labelled text statistics, as an ordered list of readable conditions.

Sequential covering: a rule starts empty and grows by the threshold that best separates bad from good
documents among those it still covers. It is then pruned on labelled documents that did not take part in
growing it, and what it covers is set aside before the next rule is grown. The finished list is a Spark ``CASE``
expression. Statistics, learning and verdicts all run as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_PATTERN, free_names, held_out, read_documents, stored
from ledgerline.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

#: What rules may test, each a ratio or a count over the statistics of ``text_statistics``. A ratio is NULL for a text
#: without words, which counts as 0.
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capitals_per_character": "try_divide(n_capitals, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "characters_per_word": "try_divide(word_chars, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_lines": "cast(n_dup_lines as double)",
}

#: Thresholds tried per feature, most thresholds in a rule, most rules.
THRESHOLDS = 32
MOST_CONDITIONS = 3
MOST_RULES = 12
#: A rule is kept when at least this share of what it covers is bad, and so many bad documents at least.
LEAST_PRECISION = 0.8
LEAST_COVERED = 3


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text. NULL counts as an empty text.

    ``word_chars``: code points in words. ``n_symbols``: characters of ``SYMBOLS``. ``n_dup_lines``: lines with a
    word that equal an earlier line. ``n_repeat_words``: words inside a window of five words that occurs more
    than once in the text. ``n_capitals`` and ``n_marks``: letters A-Z, and exclamation and question marks.
    Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    words, lines, windows, ordered, at = free_names(documents, "_words", "_lines", "_windows", "_ordered", "_at")
    counted = documents.withColumns({
        words: F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda word: word != ""),
        lines: F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN)),
        "word_chars": without(" \t\n\x0b\f\r").cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_capitals": (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long"),
        "n_marks": (F.length(text) - without("!?")).cast("long"),
    })
    # One hash for each window; words at the end that start no whole window are cut off.
    hashed = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW_WORDS)))),
        1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    counted = counted.withColumns({
        "n_words": F.size(words).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        windows: hashed,
    }).drop(words, lines)
    # Most texts repeat no window. In the others, sorting brings equal windows together.
    counted = counted.withColumn(ordered, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))))).drop(windows)
    repeated = F.filter(ordered, lambda entry, i: F.coalesce(
        (entry["window"] == F.get(ordered, i - 1)["window"]) | (entry["window"] == F.get(ordered, i + 1)["window"]),
        entry["window"] == F.get(ordered, i - 1)["window"], entry["window"] == F.get(ordered, i + 1)["window"]))
    counted = counted.withColumn(at, F.array_sort(F.transform(repeated, lambda entry: entry["at"]))).drop(ordered)
    # Each window adds its words up to the start of the next repeated window.
    covered = F.transform(at, lambda place, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - place, F.lit(WINDOW_WORDS))))
    return counted.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long")).drop(at)


def fails_base_rules() -> Column:
    """Under ten words, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def _information(bad: int, good: int) -> float:
    return log2(bad / (bad + good)) if bad else 0.0


def _grown_rule(rows: DataFrame, edges: dict[str, list[float]]) -> Rule:
    """Add the threshold with the highest information gain until only bad documents are covered."""
    rule: Rule = ()
    for _ in range(MOST_CONDITIONS):
        # Documents per feature, interval between thresholds, and label: a small table whatever the input.
        place = lambda name: F.size(F.filter(F.array(*map(F.lit, edges[name])),
                                             lambda edge: edge < F.coalesce(F.expr(FEATURES[name]), F.lit(0.0))))
        histogram = (rows.filter(covers(rule)).select("bad", F.explode(F.array(*(
            F.struct(F.lit(name).alias("feature"), place(name).alias("place")) for name in edges))).alias("f"))
            .groupBy("f.feature", "f.place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
        best, best_gain, pure = None, 0.0, False
        for name, thresholds in edges.items():
            cells = [(r["place"], r["bad"], r["good"]) for r in histogram if r["feature"] == name]
            all_bad, all_good = sum(b for _, b, _ in cells), sum(g for _, _, g in cells)
            for i, threshold in enumerate(thresholds):
                over = (sum(b for p, b, _ in cells if p > i), sum(g for p, _, g in cells if p > i))
                for above, (bad, good) in ((True, over), (False, (all_bad - over[0], all_good - over[1]))):
                    gain = bad * (_information(bad, good) - _information(all_bad, all_good))
                    if gain > best_gain + 1e-9:
                        best, best_gain, pure = Condition(name, above, threshold), gain, good == 0
        if best is None:
            break
        rule = (*rule, best)
        if pure:
            break
    return rule


def _pruned_rule(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of the rule that does best on fresh documents, and how many bad and good ones it covers."""
    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.count_if(covers(part) & (F.col("bad") == bad)) for part in parts for bad in (True, False))).first()
    scored = [(part, counts[2 * i], counts[2 * i + 1]) for i, part in enumerate(parts)]
    return max(scored, key=lambda s: ((s[1] - s[2]) / max(s[1] + s[2], 1), s[1], -len(s[0])))


def learn_decision_list(labelled: DataFrame) -> list[Rule]:
    """Rules for bad documents, in the order in which they apply.

    ``labelled`` has the columns of ``text_statistics``, ``doc_id`` and a boolean ``bad``; rows with a NULL label are
    ignored, and texts without words are learned from like others. Two thirds of the rows grow rules, the others prune them. Without bad or without good rows there is
    nothing to tell apart and the list is empty.
    """
    rows = stored(labelled.filter("bad is not null").select(
        "bad", "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_repeat_words", "n_dup_lines",
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")), "decision-list-rows")
    quantiles = rows.agg(*(F.percentile_approx(F.expr(e), [i / THRESHOLDS for i in range(1, THRESHOLDS)], 1000)
                           for e in FEATURES.values())).first()
    edges = {name: sorted({0.0, *(q or [])}) for name, q in zip(FEATURES, quantiles)}
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _grown_rule(rows.filter("grows"), edges)
        if not rule:
            break
        rule, bad, good = _pruned_rule(rows.filter("not grows"), rule)
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule)
        rows = rows.filter(~covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False from the first rule that covers a document, else true. Takes texts without words, too."""
    column = None
    for rule in rules:
        column = F.when(covers(rule), False) if column is None else column.when(covers(rule), False)
    return F.lit(True) if column is None else column.otherwise(True)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and whether it is kept: neither they nor
    the rules learned from ``labels.quality`` reject it. Held-out documents take no part in learning."""
    statistics = stored(text_statistics(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text"),
                        "text-statistics").withColumn("base_failed", fails_base_rules())
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_decision_list(statistics.filter("not base_failed").join(labels.filter(~held_out(F.col("doc_id"))), "doc_id"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                             (~F.col("base_failed") & verdict(rules)).alias("kept"))
