"""Personal data in texts: fixed forms, and further identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. They serve as seeds:
the words around them give lexical patterns, and the patterns match other identifier-like strings. Patterns and
strings form a graph. A pattern is as good as the strings it matches, and a string as good as the patterns that
match it; Spark scores both in turns. Patterns that end up with a high score then find identifiers whose form
is not known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import free_names, read_documents, stored, text_slices

KINDS = ("email", "ip", "card", "phone")

#: A pattern counts when it was seen around at least so many different seeds and reaches this score.
LEAST_SEEDS = 3
LEAST_SCORE = 0.8
SCORING_ROUNDS = 3

Span = tuple[int, int]
_PATTERNS = "map<string, struct<kind: string, score: double>>"

_MAIL_NAME = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats, and no start within a number, keep the search linear in long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")
# A word with a digit or an at sign, from its first character on.
_IDENTIFIER = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_MARKS = "\"'`.,;:!?()[]{}<>"
# Between two groups of one identifier: a blank, or the four capitals of a bank code.
_JOINT = re.compile(r"\x20(?:[A-Z]{4}\x20)?")


def _emails(text: str) -> Iterator[Span]:
    taken, at = 0, text.find("@")
    while at >= 0:
        # The name reaches back from the sign, at most to the end of the last address.
        start = taken + len(text[taken:at].rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        taken = host.end() if host else at + 1
        at = text.find("@", taken)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = _NO_DIGITS.sub("", match)
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_NO_DIGITS.sub("", match)) <= 15


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans with a known form, by kind and then position. Kinds are searched for independently."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        if kind != "phone" or "+" in text:
            found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns of a string: the two words before it, and the words next to it on both sides. Words are
    looked for within the line and 80 characters; the start of a line counts as a word."""
    line = text.rfind("\n", max(0, start - 80), start) + 1
    before = text[max(line, start - 80):start].lower().split()
    if line or start <= 80:
        before = ["^", *before]
    after = text[end:end + 80].split("\n", 1)[0].lower().split()
    patterns = [f"{before[-2]} {before[-1]} _"] if len(before) > 1 else []
    return patterns + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _groups(text: str, known: list[tuple[str, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Identifier-like words that no known form touches, as ``start, end`` without marks and the end with them.
    Words with digits that only a blank separates are groups of one run."""
    taken = sorted((s, e) for _, s, e in known)
    at, run = 0, []
    for match in _IDENTIFIER.finditer(text):
        word = match[0].rstrip(_MARKS)
        start = match.start() + len(word) - len(word.lstrip(_MARKS))
        end = match.start() + len(word)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= end or at < len(taken) and taken[at][0] < end:
            continue
        digits = not _NO_DIGITS.fullmatch(word)
        # A comma or full stop ends an identifier; a bracket does not.
        if run and not (digits and text[run[-1][2] - 1] not in "\"'`.,;:!?" and _JOINT.fullmatch(text, run[-1][2], match.start())):
            yield run
            run = []
        run.append((start, end, match.end()))
        if not digits:
            yield run
            run = []
    if run:
        yield run


def _other_identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """Strings of at least four characters that may be identifiers, with their patterns. From each group of a run,
    first all that follows in the run, then the group alone with the patterns that only it has."""
    for run in _groups(text, known):
        for start, end, word_end in run:
            seen = []
            for stop in dict.fromkeys((run[-1][1], end)):
                # An area code keeps its opening bracket.
                first = start - (text[start - 1:start] == "(" and ")" in text[start:min(stop, word_end)])
                if stop - first >= 4:
                    patterns = [p for p in _contexts(text, first, stop) if p not in seen]
                    seen += patterns
                    yield first, stop, patterns


def learn_patterns(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Patterns with a high score: ``pattern, kind, score``, stored. Copies of a string count once for a pattern."""
    def graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(0)):
                edges = []
                for text in batch.column(0).slice(start, end - start).to_pylist():
                    known = known_forms(text)
                    edges += [(p, text[s:e], kind) for kind, s, e in known for p in _contexts(text, s, e)]
                    # Long series of numbers are told apart by their beginning.
                    edges += [(p, text[s:min(e, s + 80)], None) for s, e, patterns in _other_identifiers(text, known) for p in patterns]
                yield pa.record_batch([pa.array([e[k] for e in edges], pa.string()) for k in range(3)],
                                      names=["pattern", "value", "seed"])

    # Without a digit or an at sign there is neither a seed nor another identifier.
    relevant = texts.select(F.col(text_col).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
    edges = stored(relevant.mapInArrow(graph, "pattern string, value string, seed string").distinct(), "personal-data-contexts")
    # A pattern belongs to the kind that most of its seeds have; patterns with too few seeds never count.
    seeds = edges.filter("seed is not null").groupBy("pattern", "seed").count()
    kinds = (seeds.groupBy("pattern").agg(F.max(F.struct("count", "seed")).alias("top"))
             .filter(F.col("top.count") >= LEAST_SEEDS).select("pattern", F.col("top.seed").alias("kind"), F.col("top.count").alias("seeds")))
    edges = stored(edges.join(kinds, "pattern").withColumn(
        "given", F.when(F.col("seed").isNotNull(), (F.col("seed") == F.col("kind")).cast("double"))), "personal-data-graph")
    scores = None
    for _ in range(SCORING_ROUNDS):
        values = edges.withColumn("belief", F.coalesce("given", F.lit(0.0)))
        if scores is not None:
            # A string that is no seed is as credible as the patterns that match it are on average.
            beliefs = (edges.filter("given is null").join(scores, "pattern").groupBy("value", "kind")
                       .agg(F.avg("score").alias("believed")))
            values = edges.join(beliefs, ["value", "kind"], "left").withColumn(
                "belief", F.coalesce("given", "believed", F.lit(0.0)))
        scores = stored(values.groupBy("pattern").agg(F.avg("belief").alias("score")), "personal-data-scores")
    return stored(scores.filter(F.col("score") >= LEAST_SCORE).join(kinds, "pattern").select("pattern", "kind", "score"),
                  "personal-data-patterns")


def find_spans(text: str, patterns: dict[str, tuple[str, float]]) -> list[tuple[str, int, int, bool]]:
    """All spans ``(kind, start, end, learned)`` in code points, end exclusive, by kind and position. ``patterns`` has
    kind and score of the learned patterns, at least of those that occur in the text."""
    known = known_forms(text)
    spans = [(*span, False) for span in known]
    if patterns:
        at = 0
        for start, end, own in _other_identifiers(text, known):
            hits = [patterns[p] for p in own if p in patterns] if start >= at else []
            if hits:
                spans.append((max(hits, key=lambda h: h[1])[0], start, end, True))
                at = end
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _with_own_patterns(documents: DataFrame, patterns: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """Add those of the learned patterns that occur in the text, as a map to kind and score; also return the column's name."""
    digests, column = free_names(documents, "_text", "_patterns")
    if patterns.isEmpty():
        return documents.withColumn(column, F.lit(None).cast(_PATTERNS)), column

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                rows = [(key, p) for key, text in zip(*(c.to_pylist() for c in batch.slice(start, end - start).columns))
                        for p in {p for *_, own in _other_identifiers(text, known_forms(text)) for p in own}]
                yield pa.record_batch([pa.array([r[k] for r in rows], pa.string()) for k in range(2)], names=["digest", "pattern"])

    # Copies of a text have the same patterns, so texts are known by their digest.
    digest = F.sha2(F.col(text_col).cast("string"), 256)
    found = (documents.select(digest.alias("digest"), F.col(text_col).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
             .mapInArrow(contexts, "digest string, pattern string").join(patterns, "pattern").distinct())
    own = stored(found.groupBy(F.col("digest").alias(digests)).agg(F.map_from_entries(F.collect_list(
        F.struct("pattern", F.struct("kind", "score")))).cast(_PATTERNS).alias(column)), "personal-data-matches")
    return documents.withColumn(digests, digest).join(own, digests, "left").drop(digests), column


def _own(patterns: list | None) -> dict[str, tuple[str, float]]:
    return {pattern: (hit["kind"], hit["score"]) for pattern, hit in patterns or ()}


def with_personal_spans(documents: DataFrame, patterns: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: the personal data in each whole text as an array of ``kind, start, end, learned``; empty for a
    NULL text."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, learned: boolean>>")
    def spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
        for texts, own in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "learned"), s)) for s in find_spans(t.as_py() or "", _own(p.as_py()))]
                            for t, p in zip(texts, own)], pa.list_(fields))

    matched, own = _with_own_patterns(documents, patterns, text_col)
    return matched.withColumn("spans", spans(text_col, own)).drop(own)


def redact(documents: DataFrame, patterns: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the personal data in each text by its kind in brackets, such as ``[email]``. Spans that touch are
    replaced together, under the kind of the first. NULL stays NULL."""
    @F.arrow_udf("string")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, own in batches:
            yield pa.array([None if t.as_py() is None else redacted(t.as_py(), _own(p.as_py())) for t, p in zip(texts, own)], pa.string())

    matched, own = _with_own_patterns(documents, patterns, text_col)
    return matched.withColumn(text_col, clean(text_col, own)).select(*documents.columns)


def redacted(text: str, patterns: dict[str, tuple[str, float]]) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text, patterns), key=lambda s: s[1:3]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind of the known forms, a digest of their positions, and all
    spans, learned ones included, as ``kind:start:end``."""
    documents = read_documents(spark, tables_dir)
    spans = with_personal_spans(documents.select("doc_id", "text"), learn_patterns(documents)).withColumnRenamed("spans", "all_spans")
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("all_spans", lambda s: ~s["learned"])
    of_kind = lambda kind: F.filter(known, lambda s: s["kind"] == kind)
    return spans.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("all_spans").alias("spans"))
