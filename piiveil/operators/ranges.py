"""Joins on ranges and on nearness in time, as joins on equal bins.

A condition such as ``e.at BETWEEN w.start AND w.end`` names no equal columns, so every row
would meet every other. Here each range lies in at most two bins of a size that suits its
length, and a point looks into one bin of each size in use. Rows then meet on equal
bins, and the condition itself decides.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPERAND = r"((?:(?!\b(?:and|or|not|between|in|like|is|case)\b)[^<>=!'\"])+)"
_BETWEEN = re.compile(rf"^\s*{_OPERAND}\bbetween\b{_OPERAND}\band\b{_OPERAND}$", re.IGNORECASE)
_COMPARED = re.compile(rf"^\s*{_OPERAND}(<=|>=|<|>|={{1,2}}){_OPERAND}$", re.IGNORECASE)
_QUALIFIER = re.compile(r"([A-Za-z_]\w*|`[^`]+`)\s*[.]")
_FAR = float(1 << 61)


class Range(NamedTuple):
    """``low <= point <= high`` follows from the join's conditions."""

    point: str
    low: str
    high: str
    point_first: bool


def _type(df: DataFrame, expression: str) -> T.DataType:
    return df.select(F.expr(expression)).schema[0].dataType


def find_range(left: DataFrame, right: DataFrame, alias: str, conditions: tuple[str, ...]) -> Range | None:
    """A range that ties ``left`` to ``right``, which is known as ``alias``, unless some
    equality already does.

    Only whole conditions of the forms ``a < b`` (or ``<=``, ``>``, ``>=``) and
    ``a BETWEEN b AND c`` over qualified columns are used. Others simply stay conditions."""
    def side(expression: str) -> bool | None:
        # True for the right table alone, False for the left ones alone.
        names = {n.lower().strip("`") for n in _QUALIFIER.findall(expression)}
        return None if not names or (alias.lower() in names and len(names) > 1) else alias.lower() in names

    ordered = []
    for text in conditions:
        if found := _BETWEEN.match(text):
            ordered += [(found[2], found[1]), (found[1], found[3])]
        elif found := _COMPARED.match(text):
            a, sign, b = found.groups()
            if sign[0] == "=":
                if {side(a), side(b)} == {True, False}:
                    return None
            else:
                ordered.append((a, b) if sign[0] == "<" else (b, a))
    for low, point in ordered:
        for other, high in ordered:
            if other.strip() != point.strip() or None in (side(low), side(high), side(point)):
                continue
            if not side(low) == side(high) == (not side(point)):
                continue
            points, ranges = (right, left) if side(point) else (left, right)
            kinds = [_type(points, point), _type(ranges, low), _type(ranges, high)]
            if _place(kinds, F.lit(None)) is not None:
                return Range(point, low, high, not side(point))
    return None


def _place(kinds: list[T.DataType], value: Column) -> Column | None:
    """A whole number that never falls while ``value`` rises; None for types without one."""
    if all(isinstance(k, T.NumericType) for k in kinds):
        return F.floor(F.greatest(F.least(value.cast("double"), F.lit(_FAR)), F.lit(-_FAR))).cast("long")
    if len(set(kinds)) > 1:
        return None
    if isinstance(kinds[0], T.DateType):
        return F.unix_date(value).cast("long")
    if isinstance(kinds[0], T.TimestampType):
        return F.unix_seconds(value)
    if isinstance(kinds[0], T.TimestampNTZType):
        return F.unix_date(value.cast("date")) * F.lit(86_400).cast("long") + (
            F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value))
    return None


def _bin(place: Column, size: Column) -> Column:
    return F.call_function("shiftright", place, size)


def with_bins(left: DataFrame, right: DataFrame, found: Range, name: str) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides with their bins, and the condition that bins are equal.

    A pair that fits meets in exactly one bin. Rows that can't fit any other, because an end is
    NULL or the range is empty, are left out, so this serves inner joins only."""
    points, ranges = (left, right) if found.point_first else (right, left)
    kinds = [_type(points, found.point), _type(ranges, found.low), _type(ranges, found.high)]
    low, high = (_place(kinds, F.expr(e)) for e in (found.low, found.high))
    # The size is a power of two above the length, so a range crosses at most one border.
    size = F.length(F.bin(high - low))
    sized = ranges.where(low <= high)
    both = F.array_distinct(F.array(_bin(low, size), _bin(high, size)))
    binned = sized.select("*", size.alias(f"{name}_size"), F.explode(both).alias(f"{name}_bin"))
    # At most 64 sizes exist, however many ranges there are.
    sizes = sized.select(size.alias(f"{name}_look")).distinct()
    place = _place(kinds, F.expr(found.point))
    looking = points.where(place.isNotNull()).join(F.broadcast(sizes)).select(
        "*", _bin(place, F.col(f"{name}_look")).alias(f"{name}_at"))
    same = (F.col(f"{name}_look") == F.col(f"{name}_size")) & (F.col(f"{name}_at") == F.col(f"{name}_bin"))
    return (looking, binned, same) if found.point_first else (binned, looking, same)


def followers(rows: DataFrame, group: str, time: str, seconds: int) -> DataFrame:
    """Add ``follows``: whether another row of the same ``group`` is earlier by at most
    ``seconds``, that many included. Rows of equal time don't follow each other.

    Time is cut into spans of that length. An earlier row near enough is either in the same span,
    where the first row tells, or in the one before, where the last row tells. So a group of
    any size is split by time, and only these two values per span are joined. A NULL group or time
    follows nothing."""
    span = F.window(time, f"{seconds} seconds")["start"]
    length = F.expr(f"INTERVAL {seconds} SECONDS")
    ends = rows.where(F.col(time).isNotNull() & F.col(group).isNotNull()).groupBy(
        F.col(group).alias("_group"), span.alias("_span")).agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    nothing = F.lit(None).cast(rows.schema[time].dataType)
    told = ends.select("_group", "_span", "_first", nothing.alias("_last")).unionByName(
        ends.select("_group", (F.col("_span") + length).alias("_span"), nothing.alias("_first"), "_last"))
    near = told.groupBy("_group", "_span").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    placed = rows.withColumn("_at", F.window(F.coalesce(F.col(time), F.lit("1970-01-01").cast(
        rows.schema[time].dataType)), f"{seconds} seconds")["start"])
    joined = placed.join(near, (placed[group] == near["_group"]) & (placed["_at"] == near["_span"]), "left")
    follows = (F.col("_first") < F.col(time)) | (F.col("_last") >= F.col(time) - length)
    return joined.withColumn("follows", F.coalesce(follows, F.lit(False))).drop("_at", "_group", "_span", "_first", "_last")
