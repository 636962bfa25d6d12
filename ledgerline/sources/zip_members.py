"""Executor-side reading of ZIP archives of tab-separated members.

This module depends only on the standard library and pyarrow, and is shipped
to Python workers by value, so executors need not have the package installed.
"""

from __future__ import annotations

import codecs
import io
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa

BATCH_PATTERN = r"(\d{4})[qQ](\d)"
_BLOCK_SIZE = 4 << 20


def normalize_header(names: Sequence[str]) -> list[str]:
    """Header names trimmed, without a byte-order mark, lower-cased."""
    return [n.replace("﻿", "").strip().lower() for n in names]


def batch_of_path(path: str, first_year: int = 2009, last_year: int = 2024) -> str | None:
    """``yyyyqN`` named in a file name, or None when absent or out of range."""
    m = re.search(BATCH_PATTERN, path.rsplit("/", 1)[-1])
    if not m:
        return None
    year, quarter = int(m.group(1)), int(m.group(2))
    if not (first_year <= year <= last_year and 1 <= quarter <= 4):
        return None
    return f"{year}q{quarter}"


def _archives(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """``(path, content)`` of each archive in a batch, converted one at a time."""
    paths, contents = batch.column("path"), batch.column("content")
    for i in range(batch.num_rows):
        yield paths[i].as_py(), contents[i].as_py()


def _member_header(zf: zipfile.ZipFile, member: str) -> list[str]:
    with zf.open(member) as fh:
        first = fh.readline()
    return normalize_header(first.decode("utf-8", errors="replace").rstrip("\r\n").split("\t"))


def _verify_member(zf: zipfile.ZipFile, member: str) -> None:
    """Read a member to its end so a damaged one fails its CRC check."""
    with zf.open(member) as fh:
        while fh.read(1 << 20):
            pass


def _member_status(path: str, archive: zipfile.ZipFile | str, member: str, required: Sequence[str]) -> dict:
    """Header, ok flag and the reason why a member is unusable. ``archive`` is the reason when it cannot be opened."""
    status = {"path": path, "member": member, "ok": False, "reason": None, "header": None}
    if isinstance(archive, str):
        return status | {"reason": archive}
    if member not in archive.namelist():
        return status | {"reason": "member missing"}
    try:
        header = _member_header(archive, member)
        _verify_member(archive, member)
    except Exception as exc:
        return status | {"reason": f"member damaged: {type(exc).__name__}"}
    missing = [c for c in required if c not in header]
    return status | {"ok": not missing, "reason": f"header lacks {','.join(missing)}" if missing else None, "header": "\t".join(header)}


def _opened(file) -> zipfile.ZipFile | str:
    """The archive, or the reason why it cannot be opened."""
    try:
        return zipfile.ZipFile(file)
    except Exception as exc:
        return f"archive cannot be opened: {type(exc).__name__}"


def member_status_batches(batches: Iterator[pa.RecordBatch], members: Sequence[str],
                          required: dict[str, Sequence[str]]) -> Iterator[pa.RecordBatch]:
    """Per archive and member: header, ok flag and the reason it is unusable."""
    for batch in batches:
        rows = []
        for path, content in _archives(batch):
            archive = _opened(io.BytesIO(content or b""))
            rows += [_member_status(path, archive, m, required.get(m, ())) for m in members]
        yield pa.RecordBatch.from_pylist(rows, schema=STATUS_ARROW)


def _open_file(path: str):
    """Random access to a file: only the parts that are read travel."""
    from pyarrow import fs as pafs

    uri = quote(re.sub("^file:/+", "file:///", re.sub("^s3a:", "s3:", path)), safe="/:@")
    filesystem, place = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(place)


def file_status_batches(batches: Iterator[pa.RecordBatch], required: dict[str, Sequence[str]]) -> Iterator[pa.RecordBatch]:
    """The same for ``path, member`` rows of archive files. The directory at a file's end leads to the member's bytes."""
    for batch in batches:
        rows = []
        for path, member in zip(*(c.to_pylist() for c in batch.columns)):
            with _open_file(path) as file:
                rows.append(_member_status(path, _opened(file), member, required.get(member, ())))
        yield pa.RecordBatch.from_pylist(rows, schema=STATUS_ARROW)


def file_row_batches(batches: Iterator[pa.RecordBatch], member: str, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """All-text rows of one member of archive files."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _open_file(path) as file:
                yield from _read_member_rows(path, file, member, columns)


STATUS_ARROW = pa.schema([("path", pa.string()), ("member", pa.string()), ("ok", pa.bool_()),
                          ("reason", pa.string()), ("header", pa.string())])
STATUS_DDL = "path string, member string, ok boolean, reason string, header string"


def _read_member_rows(path: str, file, member: str, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """All lines but the header and empty ones, in blocks of bounded size.

    A line with too few fields has NULL for the missing ones, and surplus fields are ignored, so no line is lost.
    Of columns that repeat a name, the first counts.
    """
    with zipfile.ZipFile(file) as zf, zf.open(member) as fh:
        header = normalize_header(fh.readline().decode("utf-8", errors="replace").rstrip("\r\n").split("\t"))
        places = [header.index(c) if c in header else len(header) for c in columns]
        while lines := fh.readlines(_BLOCK_SIZE):
            rows = [line.rstrip("\r\n").split("\t") for line in (b.decode("utf-8", errors="replace") for b in lines) if line.rstrip("\r\n")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows), pa.string()),
                 *(pa.array([(row[i] or None) if i < len(row) else None for row in rows], pa.string()) for i in places)],
                names=["archive", *columns])


def member_row_batches(batches: Iterator[pa.RecordBatch], member: str,
                       columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Executor side of ``archive_member_rows``: all-text rows of one member.

    Unusable archives are excluded by their status before this runs, so any error here fails the task.
    """
    for batch in batches:
        for path, content in _archives(batch):
            yield from _read_member_rows(path, io.BytesIO(content), member, columns)


_MANIFEST_ARROW = pa.schema([("batch", pa.string()), ("path", pa.string()), ("member", pa.string()),
                             ("target", pa.string()), ("ok", pa.bool_()), ("reason", pa.string()),
                             ("header", pa.string()), ("header_line", pa.string()), ("header_repeats", pa.int64()),
                             ("bytes", pa.int64())])


def extract_batches(batches: Iterator[pa.RecordBatch], out_root: str, members: Sequence[str],
                     required: dict, first_year: int, last_year: int) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(out_root)
    for batch in batches:
        rows = {k: [] for k in _MANIFEST_ARROW.names}

        def add(b, p, m, target, ok, reason, header=None, line=None, repeats=0, size=0):
            for k, v in zip(_MANIFEST_ARROW.names, (b, p, m, target, ok, reason, header, line, repeats, size)):
                rows[k].append(v)

        for path, content in _archives(batch):
            quarter = batch_of_path(path, first_year, last_year)
            if quarter is None:
                for m in members:
                    add(None, path, m, None, False, "quarter missing or out of range")
                continue
            try:
                zf = zipfile.ZipFile(io.BytesIO(content or b""))
                names = set(zf.namelist())
            except Exception as exc:
                for m in members:
                    add(quarter, path, m, None, False, f"archive cannot be opened: {type(exc).__name__}")
                continue
            stem = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
            # A name that needs no escaping in any kind of path, and that no other archive has.
            place = f"batch={quarter}/{re.sub(r'[^A-Za-z0-9._-]', '_', stem)}-{uuid.uuid4().hex}"
            folder = f"{root}/{place}"
            filesystem.create_dir(folder, recursive=True)
            for m in members:
                if m not in names:
                    add(quarter, path, m, None, False, "member missing")
                    continue
                target = f"{folder}/{m}"
                size, repeats = 0, 0
                try:
                    with zf.open(m) as src, filesystem.open_output_stream(target) as dst:
                        first = src.readline()
                        header = normalize_header(first.decode("utf-8", errors="replace").rstrip("\r\n").split("\t"))
                        dst.write(first)
                        size += len(first)
                        # Readers of text drop a byte-order mark at the beginning of a file.
                        first = first.rstrip(b"\r\n").removeprefix(codecs.BOM_UTF8)
                        while lines := src.readlines(_BLOCK_SIZE):
                            dst.writelines(lines)
                            size += sum(map(len, lines))
                            repeats += sum(line.rstrip(b"\r\n") == first for line in lines)
                except Exception as exc:
                    # The partial copy was made by this task; remove it.
                    filesystem.delete_file(target)
                    add(quarter, path, m, None, False, f"member damaged: {type(exc).__name__}")
                    continue
                missing = [c for c in required.get(m, ()) if c not in header]
                add(quarter, path, m, f"{out_root}/{place}/{m}", not missing,
                    f"header lacks {','.join(missing)}" if missing else None, "\t".join(header), first.decode("utf-8", errors="replace"), repeats, size)
            zf.close()
        yield pa.RecordBatch.from_pydict(rows, schema=_MANIFEST_ARROW)


