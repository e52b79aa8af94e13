"""Division of series into periods of steady level, at the least cost of all divisions.

A division costs a fixed amount for each segment and the squared distances of its values from their segment's mean. The series of a key
passes through one task in order. The task keeps only those starts of the last segment that could still become the best for some
level, and hands over segments as soon as every such start agrees on them. So its memory doesn't grow with the series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs closer than this are equal.
TOLERANCE = 1e-6
#: Starts are given up only if worse by more than this, so that equal divisions stay in the choice.
MARGIN = 2 * TOLERANCE
#: After so many values, segments that are certain are handed over.
SETTLE_EVERY = 1000

SEGMENTS = pa.schema([("key", pa.string()), ("segment", pa.int32()), ("start_us", pa.int64()), ("end_us", pa.int64()), ("n", pa.int64()),
                      ("mean", pa.float64()), ("cost", pa.float64())])


@dataclass(eq=False)
class Segment:
    """The last segment of the best division up to some value, with the segment before it."""

    number: int
    start: int
    end: int
    n: int
    mean: float
    earlier: Segment | None
    written: bool = False


@dataclass(eq=False)
class Start:
    """A possible last segment: the cost up to now, and the levels (ranges) at which no other start is cheaper."""

    earlier: Segment | None
    start: int
    cost: float
    n: int = 0
    mean: float = 0.0
    ranges: list[tuple[float, float]] = field(default_factory=lambda: [(-math.inf, math.inf)])

    def add(self, value: float, n: int) -> None:
        gap = value - self.mean
        self.cost += gap * gap * self.n * n / (self.n + n)
        self.n += n
        self.mean += gap * n / self.n

    def cheaper_within(self, bound: float) -> tuple[float, float] | None:
        """The levels at which this start costs at most ``bound``."""
        if self.cost > bound:
            return None
        half = math.sqrt((bound - self.cost) / self.n)
        return self.mean - half, self.mean + half

    @property
    def number(self) -> int:
        return self.earlier.number + 1 if self.earlier else 1


class Division:
    """The cheapest division of the values added so far."""

    def __init__(self, penalty: float):
        self.penalty = penalty
        self.starts: list[Start] = []
        self.last: Segment | None = None
        self.cost = 0.0

    def add(self, value: float, n: int, start: int, end: int) -> None:
        """``n`` successive values that are equal, the first at time ``start`` and the last at ``end``."""
        bound = self.cost + self.penalty
        new = Start(self.last, start, bound)
        kept = []
        for s in self.starts:
            # From here on, the difference between an old start and the new one is the same for ever at each level.
            wide, sure = s.cheaper_within(bound + MARGIN), s.cheaper_within(bound - MARGIN)
            if wide:
                s.ranges = [(max(a, wide[0]), min(b, wide[1])) for a, b in s.ranges if a <= wide[1] and b >= wide[0]]
                if s.ranges:
                    kept.append(s)
            if sure:
                new.ranges = [r for a, b in new.ranges for r in ((a, min(b, sure[0])), (max(a, sure[1]), b)) if r[0] <= r[1]]
        self.starts = kept + [new]
        for s in self.starts:
            s.add(value, n)
        least = min(s.cost for s in self.starts)
        # Of equal costs, fewer segments win, then the longer last one: starts are in order of time.
        best = min((s for s in self.starts if s.cost <= least + TOLERANCE), key=lambda s: s.number)
        self.cost = best.cost
        self.last = Segment(best.number, best.start, end, best.n, best.mean, best.earlier)

    def settled(self) -> list[Segment]:
        """Segments that all possible continuations share and that weren't handed over yet, in order."""
        ends = {s.earlier for s in self.starts} | {self.last}
        while len(ends) > 1 and None not in ends:
            latest = max(ends, key=lambda e: e.number)
            ends = ends - {latest} | {latest.earlier}
        return [] if None in ends else self._hand_over(ends.pop())

    def finish(self) -> list[Segment]:
        """The remaining segments, in order."""
        return self._hand_over(self.last)

    def _hand_over(self, segment: Segment | None) -> list[Segment]:
        found, last = [], segment
        while segment and not segment.written:
            segment.written = True
            found.append(segment)
            segment = segment.earlier
        if last:
            last.earlier = None
        return found[::-1]


def _divided(batches: Iterator[pa.RecordBatch], penalty: float) -> Iterator[pa.RecordBatch]:
    """Segments of series that come one after the other, each in order of time. Only a series' last segment carries the cost."""
    key, division, seen, rows = None, None, 0, []

    def write(segments: list[Segment], cost: float | None = None) -> None:
        rows.extend({"key": key, "segment": s.number, "start_us": s.start, "end_us": s.end, "n": s.n, "mean": s.mean,
                     "cost": cost if s is segments[-1] else None} for s in segments)

    for batch in batches:
        for r in batch.to_pylist():
            if division is None or r["key"] != key:
                if division:
                    write(division.finish(), division.cost)
                key, division, seen = r["key"], Division(penalty), 0
            division.add(r["value"], r["n"], r["start_us"], r["end_us"])
            seen += 1
            if seen % SETTLE_EVERY == 0:
                write(division.settled())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SEGMENTS)
            rows.clear()
    if division:
        write(division.finish(), division.cost)
        yield pa.RecordBatch.from_pylist(rows, SEGMENTS)


def steady_periods(series: DataFrame, key: str, time: str, tie: str, value: str, penalty: float = 2.0) -> DataFrame:
    """The cheapest division of each key's values in order of ``time``, then ``tie``: key, segment, start_at, end_at, n, mean and cost.

    No best division cuts between equal values. So runs of equal values become one row first, month by month: a key with very many
    rows is spread over the months, and only its changes meet in one task. Values must not be null.
    """
    month = F.date_trunc("month", time)
    within = Window.partitionBy("key", "month").orderBy("time", "tie")
    rows = series.select(F.col(key).alias("key"), month.alias("month"), F.col(time).alias("time"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    changed = rows.withColumn("changed", F.coalesce(F.lag("value").over(within) != F.col("value"), F.lit(True)).cast("int"))
    runs = changed.withColumn("run", F.sum("changed").over(within)).groupBy("key", "month", "run").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("n"), F.min(F.struct("time", "tie")).alias("first"), F.max("time").alias("last"))
    ordered = runs.repartition("key").sortWithinPartitions("key", "first").select(
        "key", "value", "n", F.unix_micros("first.time").alias("start_us"), F.unix_micros("last").alias("end_us"))
    found = ordered.mapInArrow(lambda batches: _divided(batches, penalty),
                               "key string, segment int, start_us long, end_us long, n long, mean double, cost double")
    return found.select(F.col("key").alias(key), "segment", F.timestamp_micros("start_us").alias("start_at"), F.timestamp_micros("end_us").alias("end_at"),
                        "n", "mean", F.max("cost").over(Window.partitionBy("key")).alias("cost"))
