"""Find and redact personal data in text at any depth of a table.

The schema alone says where text can be: in columns, and in structs, lists and maps
within them. A path names such a place, for example ``guests[].email`` for a field of
every struct in a list, ``labels{}`` for the values of a map and ``labels{key}`` for
its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.functions.pii import column, has_email, has_phone, redact_emails, redact_text
from piiveil.sources.sinks import write_new


# From a value to the list of texts that it holds at some path.
Texts = Callable[[Column], Column]


class PathCounts(NamedTuple):
    """What one path of a table held before it was redacted."""

    path: str
    n_values: int
    n_email: int
    n_phone: int


def _of_field(texts: Texts, name: str) -> Texts:
    return lambda value: texts(value[name])


def _of_each(texts: Texts, listed: Texts = lambda value: value) -> Texts:
    # flatten would give NULL for the whole list if one of its elements is NULL.
    none = F.array().cast("array<string>")
    return lambda value: F.coalesce(F.flatten(F.transform(listed(value), texts)), none)


def _within(kind: T.DataType, path: str) -> Iterator[tuple[str, Texts]]:
    """Each path below a value of type ``kind`` with the list of all texts there."""
    if isinstance(kind, T.StringType):
        yield path, lambda value: F.array(value)
    elif isinstance(kind, T.StructType):
        for f in kind.fields:
            for below, texts in _within(f.dataType, f"{path}.{f.name}"):
                yield below, _of_field(texts, f.name)
    elif isinstance(kind, T.ArrayType):
        for below, texts in _within(kind.elementType, f"{path}[]"):
            yield below, _of_each(texts)
    elif isinstance(kind, T.MapType):
        for part, mark, listed in ((kind.keyType, "{key}", F.map_keys), (kind.valueType, "{}", F.map_values)):
            for below, texts in _within(part, path + mark):
                yield below, _of_each(texts, listed)


def text_paths(table: DataFrame, keep: Collection[str] = ()) -> dict[str, Column]:
    """The path of every text in ``table`` with the list of texts that a row has there.
    Columns named in ``keep`` are left out."""
    return {path: texts(column(f.name)) for f in table.schema.fields if f.name not in keep
            for path, texts in _within(f.dataType, f.name)}


def _has_text(kind: T.DataType) -> bool:
    return any(True for _ in _within(kind, ""))


def _redacted(kind: T.DataType, value: Column) -> Column:
    if not _has_text(kind):
        return value
    if isinstance(kind, T.StringType):
        return redact_text(value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _redacted(kind.elementType, x))
    if isinstance(kind, T.StructType):
        fields = [_redacted(f.dataType, value[f.name]).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))

    def entry(pair: Column, at: Column) -> Column:
        old, new = pair["key"], _redacted(kind.keyType, pair["key"])
        if isinstance(kind.keyType, T.StringType):
            new = F.when(new == old, old).otherwise(F.concat(new, F.lit(" "), (at + 1).cast("string")))
        return F.struct(new.alias("key"), _redacted(kind.valueType, pair["value"]).alias("value"))
    return F.map_from_entries(F.transform(F.map_entries(value), entry))


def redact_table(table: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace e-mail addresses by [email], then telephone numbers by [phone], in every
    text at any depth. Columns named in ``keep``, all other values, NULLs and the order of
    lists stay. A map key that changes gets its place in the map added, so that keys stay
    apart."""
    return table.select([
        (column(f.name) if f.name in keep else _redacted(f.dataType, column(f.name))).alias(f.name)
        for f in table.schema.fields])


def write_redacted(table: DataFrame, folder: str, keep: Collection[str] = ()) -> list[PathCounts]:
    """Write the redacted table to a folder that must not exist yet.

    Returns, for every path, how many texts there were and in how many an e-mail address
    or a telephone number was replaced. They are counted while the table is written, so it is
    read once."""
    paths = text_paths(table, keep)
    if not paths:
        write_new(table, folder)
        return []
    seen = Observation()
    counts = []
    for i, texts in enumerate(paths.values()):
        tests = (lambda x: x.isNotNull(), has_email, lambda x: has_phone(redact_emails(x)))
        counts += [F.sum(F.size(F.filter(texts, test)).cast("long")).alias(f"{i}_{k}")
                   for k, test in enumerate(tests)]
    write_new(redact_table(table.observe(seen, *counts), keep), folder)
    found = seen.get
    return [PathCounts(path, *(found.get(f"{i}_{k}") or 0 for k in range(3))) for i, path in enumerate(paths)]
