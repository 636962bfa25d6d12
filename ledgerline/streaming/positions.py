"""A stream of positions in an ordered table, so that a stored table can be taken step by step.

This module depends only on pyspark and is shipped to Spark's Python processes by value.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class _Steps(SimpleDataSourceStreamReader):
    def __init__(self, end: int, step: int, together: int):
        self._end, self._step, self._together = end, step, together

    def initialOffset(self) -> dict:
        return {"position": 0, "number": 0, "step": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        first = start["position"]
        after = min(first + self._step * self._together, self._end)
        if after <= first:
            return iter([]), start
        end = {"position": after, "number": start["number"] - (first - after) // self._step, "step": self._step}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        firsts = range(start["position"], end["position"], end["step"] or 1)
        return iter([(start["number"] + i, first, min(first + end["step"], end["position"])) for i, first in enumerate(firsts)])


class PositionSource(DataSource):
    """Rows ``number, first, after``: the next ``step`` positions, up to ``end`` (exclusive), and how many steps came before. Up to
    ``together`` steps come at a time. The stream's checkpoint keeps the position and number reached, so a restart goes on from there."""

    @classmethod
    def name(cls) -> str:
        return "table_positions"

    def schema(self) -> str:
        return "number long, first long, after long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _Steps(int(self.options["end"]), int(self.options["step"]), int(self.options["together"]))
