"""Quarterly ZIP archives of tab-separated members.

Archives come in two forms. As rows with their ``content`` (a stored table of landed archives), one archive is read by one task.
As files (``archive_files``), each member is read by a task of its own: the directory at the end of a ZIP file tells where
the member lies, and only that part of the file is read.

The executor-side code is deliberately small: it opens the archive, normalises the member's header and splits the lines
into fields in bounded blocks. Everything after that (typing, joins, writes) is plain DataFrame work. Row groups of a
table of archives should hold only a few of them, since one Arrow batch carries whole archives into the Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import zip_members
from ledgerline.sources.zip_members import (
    BATCH_PATTERN, STATUS_DDL, file_row_batches, file_status_batches, member_row_batches, member_status_batches,
)

# Ship the executor-side reader by value: workers need not import the package.
cloudpickle.register_pickle_by_value(zip_members)

ARCHIVE_MEMBERS = ("sub.txt", "num.txt", "pre.txt", "tag.txt")
# Columns read from each member, by (normalised) header name.
MEMBER_COLUMNS = {
    "sub.txt": ["adsh", "cik", "name", "form", "period", "fy", "fp", "filed"],
    "num.txt": ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value"],
    "pre.txt": ["adsh", "report", "line", "stmt", "tag", "version", "plabel"],
    "tag.txt": ["tag", "version", "custom", "abstract", "datatype", "iord", "crdr", "tlabel", "doc"],
}


#: Most tasks that the members of archive files are dealt to.
MOST_FILE_TASKS = 10_000


def archive_files(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """The archive files below ``folder``: ``path, modification_time, length``. Nothing of their content is read.
    Spark leaves out empty files."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder)
            .select("path", "modificationTime", "length").withColumnRenamed("modificationTime", "modification_time"))


def _spread(rows: DataFrame) -> DataFrame:
    """One task for each row, up to ``MOST_FILE_TASKS``. The rows are only names, so Spark would put them into one."""
    return rows.repartition(max(1, min(rows.count(), MOST_FILE_TASKS)))


def batch_column(path: F.Column) -> F.Column:
    """``yyyyqN`` named in a file name (lower case), NULL when absent."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    year = F.regexp_extract(name, BATCH_PATTERN, 1)
    quarter = F.regexp_extract(name, BATCH_PATTERN, 2)
    valid = (year != "") & quarter.cast("int").between(1, 4)
    return F.when(valid, F.concat(year, F.lit("q"), quarter))


def archive_member_status(archives: DataFrame, members: Sequence[str] = ARCHIVE_MEMBERS,
                          required: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per archive and member: whether it can be used, and why not.

    An archive that cannot be opened fails all members; a member that is
    missing, damaged (CRC), or whose header lacks a required column fails.
    """
    req = dict(required or {})
    mem = list(members)
    if "content" not in archives.columns:
        return _spread(archives.select("path", F.explode(F.array(*map(F.lit, mem))).alias("member"))).mapInArrow(
            lambda it: file_status_batches(it, req), STATUS_DDL)
    return archives.select("path", "content").mapInArrow(
        lambda it: member_status_batches(it, mem, req), STATUS_DDL)


def archive_member_rows(archives: DataFrame, member: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``member`` from every archive, as text, matched by header name.

    Output: ``archive`` (the archive path) and the requested columns, all
    strings; empty fields are NULL; CRLF and LF both end lines; a header may
    carry a byte-order mark, blanks and any letter case, and its columns may
    come in any order. Pass only the columns needed: pruning cannot reach
    into the Python reader.
    """
    cols = list(columns or MEMBER_COLUMNS[member])
    ddl = ", ".join(["archive string", *[f"`{c}` string" for c in cols]])
    if "content" not in archives.columns:
        return _spread(archives.select("path")).mapInArrow(lambda it: file_row_batches(it, member, cols), ddl)
    return archives.select("path", "content").mapInArrow(
        lambda it: member_row_batches(it, member, cols), ddl)


def usable_archives(archives: DataFrame, members: Sequence[str],
                    required: dict[str, Sequence[str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split archives into those whose ``members`` are all usable, and a report
    of the others with their reasons.

    Returns ``(archives_ok, problems)``; ``problems`` has ``path, member, reason``.
    """
    status = archive_member_status(archives, members, required)
    bad = status.filter(~F.col("ok")).select("path", "member", "reason")
    ok = archives.join(bad.select("path").distinct(), "path", "left_anti")
    return ok, bad
