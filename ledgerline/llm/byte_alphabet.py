"""The byte-level alphabet of BPE vocabularies: one printable character for each byte."""

from __future__ import annotations

import re
import sys
import unicodedata


def byte_characters() -> list[str]:
    """Character for each byte value. Printable Latin-1 bytes stand for themselves; the others take
    the code points from 256 upwards, in order of their value."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def _class_of(category: str) -> str:
    """Members of a Unicode general category (by its first letter), as ranges for a character class."""
    members = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == category]
    ranges, start = [], None
    for this, following in zip(members, [*members[1:], -1]):
        start = this if start is None else start
        if following != this + 1:
            ranges.append(f"\\U{start:08x}-\\U{this:08x}")
            start = None
    return "".join(ranges)


# White space as Unicode defines it; the ``re`` module's own \\s also has four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def chunk_pattern() -> re.Pattern[str]:
    """A coarse split at white space: each run of other characters with one blank before it, then white space.

    No piece of ``piece_pattern`` lies in two chunks, so the pieces of a text are those of its chunks.
    """
    return re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def piece_pattern() -> re.Pattern[str]:
    """The split pattern of byte-level BPE: contractions, then runs of letters, of numbers and of
    other characters, each with one blank before it, then white space.

    Written for the ``re`` module, which has no ``\\p`` classes but is faster than those that do.
    """
    letters, numbers = _class_of("L"), _class_of("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+"
                      f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
