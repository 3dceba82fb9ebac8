"""Column profiling: samples, previews, statistics and sketches.

Most operators work on the *long form* of a set of tables,
``(table_name, column_name, value)`` with every value cast to text, built with
``unpivot``: one scan per table feeds all of its columns at once.

Scale notes. Sampling the n smallest distinct values shuffles the distinct
cells once (map-side partial aggregation removes repeats inside each task);
Spark then applies a partial ``WindowGroupLimit`` before the per-column
exchange, so each task forwards at most n rows per column and no single task
ever sorts a whole column. Sketch operators (distinct estimate, quantiles,
frequent values) aggregate partially and shuffle only fixed-size buffers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.functions.pii import column, has_email, has_phone

LONG_COLUMNS = ("table_name", "column_name", "value")
COUNTED_ROWS = 50_000
PARTS_PER_SPLIT = 16
MOST_PARTS = 200


def long_form(tables: Mapping[str, DataFrame],
              columns: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """``(table_name, column_name, value)`` for every cell, value as text.

    ``columns`` restricts each table to some of its columns (in that order).
    Repeated rows stay repeated; NULL cells stay as NULL values.
    """
    parts = []
    for name, df in tables.items():
        cols = list(columns[name]) if columns and name in columns else df.columns
        if not cols:
            continue
        text = df.select([column(c).cast("string").alias(c) for c in cols])
        parts.append(text.unpivot([], [column(c) for c in cols], "column_name", "value")
                     .select(F.lit(name).alias("table_name"), "column_name", "value"))
    if not parts:
        raise ValueError("no columns to profile")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


_NO_PATTERN_TEXT = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
                    T.TimestampNTZType)


def pattern_columns(df: DataFrame) -> list[str]:
    """Columns whose text form can hold an e-mail address or a '+' phone
    number; numbers, booleans, dates and times never do, so scans skip them."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, _NO_PATTERN_TEXT)]


def _rank_smallest(distinct_values: DataFrame, order: Column, n: int,
                   keys: tuple[str, ...] = ("table_name", "column_name")) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    return (distinct_values.withColumn("sample_rank", F.row_number().over(w))
            .where(F.col("sample_rank") <= n)
            .withColumn("sample_rank", F.col("sample_rank").cast("int")))


def task_samples(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """``(table_name, column_name, value)`` with at most the ``n`` smallest distinct
    text values, NULL first, of each column and task: all that :func:`smallest_samples`
    can need. Each table is scanned once and nothing is shuffled."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, pa.Array] = {}
        for batch in batches:
            for name, values in zip(batch.schema.names, batch.columns):
                known = pa.concat_arrays([kept[name], values]) if name in kept else values
                known = pc.unique(known)
                kept[name] = known.take(pc.array_sort_indices(known, null_placement="at_start")[:n])
        for name, values in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), values],
                                             names=["column_name", "value"])

    parts = [df.select([column(c).cast("string").alias(c) for c in df.columns]).mapInArrow(
        smallest, "column_name string, value string").select(F.lit(name).alias("table_name"), "column_name", "value")
        for name, df in tables.items() if df.columns]
    if not parts:
        raise ValueError("no columns to profile")
    return reduce(lambda a, b: a.unionByName(b), parts)


def smallest_samples(long: DataFrame, n: int = 5) -> DataFrame:
    """Per column the n smallest distinct text values, NULL first, then binary
    (code point) order: table_name, column_name, sample_rank, sample_value."""
    ranked = _rank_smallest(long.select(*LONG_COLUMNS).distinct(),
                            F.col("value").asc_nulls_first(), n)
    return ranked.select("table_name", "column_name", "sample_rank",
                         F.col("value").alias("sample_value"))


def _sort_key_fields(df: DataFrame) -> list[tuple[str, T.DataType]]:
    """One sort field per type family present in ``df``."""
    seen: dict[str, T.DataType] = {}
    for f in df.schema.fields:
        dt = _family(f.dataType)
        seen.setdefault(dt.simpleString(), dt)
    return [(f"k_{i}", dt) for i, dt in enumerate(seen.values())]


def _family(dt: T.DataType) -> T.DataType:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, (T.StringType, T.BooleanType, T.DateType, T.TimestampType,
                       T.TimestampNTZType, T.DecimalType, T.BinaryType)):
        return dt
    return T.StringType()


def smallest_typed_samples(df: DataFrame, n: int = 5) -> DataFrame:
    """Per column the n smallest distinct values in the column's own type
    order (numbers numerically, times in time order, text in code point
    order), NULL first: column_name, sample_rank, sample_value (text).

    Every column is unpivoted into a sort struct that has one field per type
    family, so one scan and one distinct serve all columns.
    """
    keys = _sort_key_fields(df)
    cols = []
    for f in df.schema.fields:
        fam = _family(f.dataType).simpleString()
        fields = []
        for kname, kdt in keys:
            if kdt.simpleString() == fam:
                fields.append(column(f.name).cast(kdt).alias(kname))
            else:
                fields.append(F.lit(None).cast(kdt).alias(kname))
        cols.append(F.struct(column(f.name).isNotNull().alias("present"), *fields,
                             column(f.name).cast("string").alias("text")).alias(f.name))
    names = df.columns
    long = df.select(cols).unpivot([], [column(n) for n in names], "column_name", "v")
    ranked = _rank_smallest(long.distinct(), F.col("v").asc(), n, keys=("column_name",))
    return ranked.select("column_name", "sample_rank",
                         F.col("v.text").alias("sample_value"))


def sample_preview(samples: DataFrame, columns: DataFrame) -> DataFrame:
    """One line per catalog column joining its samples in rank order with
    ', ', NULL written as empty text; columns without samples get ''."""
    lines = (samples.groupBy("table_name", "column_name")
             .agg(F.sort_array(F.collect_list(F.struct("sample_rank", "sample_value")))
                  .alias("s"))
             .select("table_name", "column_name",
                     F.array_join(F.transform("s", lambda x: x["sample_value"]), ", ", "")
                     .alias("preview")))
    return (columns.select("table_name", "column_name")
            .join(lines, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("preview", F.lit("")).alias("preview")))


def value_counts(long: DataFrame) -> DataFrame:
    """Distinct cells with their row counts: table_name, column_name, value, cnt."""
    return long.groupBy(*LONG_COLUMNS).agg(F.count("*").alias("cnt"))


def table_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of :func:`value_counts` for all cells of ``tables``, for tables of any size.

    A task counts the cells of some ten thousand rows at a time and holds no others. The
    counts are then added up in shuffled parts. There are ``PARTS_PER_SPLIT`` of them for each
    part in which the tables are read, up to ``MOST_PARTS``: so many are written straight
    to files, more would be sorted in memory first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches, COUNTED_ROWS):
            for name in rows.schema.names:
                values, counts = rows[name].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), values, counts],
                                                 names=["column_name", "value", "cnt"])

    parts = [df.select([column(c).cast("string").alias(c) for c in df.columns]).mapInArrow(
        count, "column_name string, value string, cnt long").select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items() if df.columns]
    if not parts:
        raise ValueError("no columns to profile")
    splits = sum(df.rdd.getNumPartitions() for df in tables.values())
    shuffled = min(MOST_PARTS, PARTS_PER_SPLIT * splits)
    return reduce(DataFrame.unionByName, parts).repartition(shuffled, *LONG_COLUMNS).groupBy(*LONG_COLUMNS).agg(
        F.sum("cnt").alias("cnt"))


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches put together into tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def column_stats(tables: Mapping[str, DataFrame], columns: DataFrame) -> DataFrame:
    """Per catalog column: n_rows, n_nulls, n_distinct (non-NULL, exact) and
    min/max text length of non-NULL values."""
    vc = table_value_counts(tables)
    stats = vc.groupBy("table_name", "column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"))
    z = F.lit(0).cast("bigint")
    return (columns.select("table_name", "column_name")
            .join(stats, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("n_rows", z).cast("bigint").alias("n_rows"),
                    F.coalesce("n_nulls", z).cast("bigint").alias("n_nulls"),
                    F.coalesce("n_distinct", z).cast("bigint").alias("n_distinct"),
                    "min_length", "max_length"))


def _per_table(tables: Mapping[str, DataFrame], build) -> DataFrame:
    parts = [build(name, df) for name, df in tables.items()]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sketchable(c: str, dt: T.DataType) -> Column:
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return column(c)
    if isinstance(dt, (T.ByteType, T.ShortType, T.BooleanType)):
        return column(c).cast("int")
    # Text forms of times, dates and decimals are exact and injective.
    return column(c).cast("string")


def distinct_estimate(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Per column: approx_distinct of non-NULL values and the exact n_rows.

    One scan per table. Each column feeds a DataSketches HLL sketch with
    2^lg_config_k buckets (relative standard error about 0.8% at 14), a
    fixed-size binary buffer merged map-side, so the shuffle is a few
    kilobytes per column and task. Small cardinalities are counted exactly. The
    sketch leaves out empty strings, so a column that holds one counts it extra.
    """
    def build(name: str, df: DataFrame) -> DataFrame:
        aggs = [F.count("*").alias("__n")] + [
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f.name, f.dataType),
                                                   lg_config_k)).alias(f.name) if not isinstance(
                f.dataType, T.StringType) else (F.hll_sketch_estimate(F.hll_sketch_agg(
                    _sketchable(f.name, f.dataType), lg_config_k))
                    + F.coalesce(F.max((column(f.name) == "").cast("int")), F.lit(0))).alias(f.name)
            for f in df.schema.fields]
        wide = df.agg(*aggs)
        return (wide.unpivot([column("__n")], [column(c) for c in df.columns],
                             "column_name", "approx_distinct")
                .select(F.lit(name).alias("table_name"), "column_name",
                        F.col("approx_distinct").cast("bigint").alias("approx_distinct"),
                        F.col("__n").cast("bigint").alias("n_rows")))
    return _per_table(tables, build)


def length_quantiles(tables: Mapping[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Per string column approximate p50, p90 and p99 of value lengths in
    characters (relative rank error about 1/accuracy); NULLs when no values."""
    def build(name: str, df: DataFrame) -> DataFrame | None:
        cols = string_columns(df)
        if not cols:
            return None
        wide = df.agg(*[F.percentile_approx(F.length(column(c)), [0.5, 0.9, 0.99], accuracy)
                        .alias(c) for c in cols])
        return (wide.unpivot([], [column(c) for c in cols], "column_name", "q")
                .select(F.lit(name).alias("table_name"), "column_name",
                        F.col("q")[0].cast("int").alias("p50"),
                        F.col("q")[1].cast("int").alias("p90"),
                        F.col("q")[2].cast("int").alias("p99")))
    return _per_table(tables, build)


def frequent_values(spark: SparkSession, tables: Mapping[str, DataFrame],
                    min_share: float = 0.02, max_miss_share: float = 0.005) -> DataFrame:
    """Values of string columns whose count exceeds about ``min_share`` of the
    column's non-NULL rows, with their counts.

    Pass 1 finds candidates per column with Spark's frequent-items sketch
    (bounded memory of 1/support entries per column and task, never a false
    negative above the support). Pass 2 counts each candidate exactly, and all
    other values of the column together, which also gives its total. Candidates are
    joined as a broadcast of proven size (at most 1/support values per column).
    A value is reported when its exact count reaches the midpoint between the
    two bounds, so every value above ``min_share`` is listed and none below
    ``max_miss_share``; counts are exact.
    """
    support = max_miss_share
    threshold = (min_share + max_miss_share) / 2
    cand_rows = []
    per_table_cols = {}
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        per_table_cols[name] = cols
        renamed = df.select([column(c).alias(f"c{i}") for i, c in enumerate(cols)])
        items = renamed.freqItems(renamed.columns, support).first()
        items = {f"{c}_freqItems": items[f"c{i}_freqItems"] for i, c in enumerate(cols)}
        for c in cols:
            for v in items[f"{c}_freqItems"] or []:
                if v is not None:
                    cand_rows.append((name, c, v))
    schema = T.StructType([T.StructField(n, T.StringType(), False) for n in LONG_COLUMNS])
    if not per_table_cols:
        return spark.createDataFrame([], schema).withColumn("approx_count", F.lit(0).cast("bigint"))
    max_candidates = int(len(per_table_cols) * max(len(v) for v in per_table_cols.values())
                         * (1.0 / support + 1))
    if len(cand_rows) > max_candidates:
        raise RuntimeError("frequent-items sketch returned more candidates than its bound")
    candidates = spark.createDataFrame(cand_rows, schema)
    long = long_form({n: tables[n] for n in per_table_cols}, per_table_cols)
    known = candidates.withColumn("candidate", F.col("value"))
    counts = (long.where(F.col("value").isNotNull()).join(F.broadcast(known), list(LONG_COLUMNS), "left")
              .groupBy("table_name", "column_name", "candidate").agg(F.count("*").alias("approx_count")))
    total = F.sum("approx_count").over(Window.partitionBy("table_name", "column_name"))
    return (counts.withColumn("n", total)
            .where(F.col("candidate").isNotNull() & (F.col("approx_count") >= F.col("n") * threshold))
            .select("table_name", "column_name", F.col("candidate").alias("value"),
                    F.col("approx_count").cast("bigint")))


def pattern_hits(long: DataFrame) -> DataFrame:
    """Per column: n_values (non-NULL rows), email_hits and phone_hits (rows
    whose text contains a match), every row counted. Partial aggregation keeps
    the shuffle to one row per column and task."""
    v = F.col("value")
    return long.groupBy("table_name", "column_name").agg(
        F.count(v).alias("n_values"),
        F.count_if(has_email(v)).alias("email_hits"),
        F.count_if(has_phone(v)).alias("phone_hits"))


def suggest_code(email_hits: Column, phone_hits: Column) -> Column:
    """NULL without hits, else 1 when e-mail hits are at least phone hits, else 2."""
    return (F.when((email_hits == 0) & (phone_hits == 0), F.lit(None).cast("int"))
            .when(email_hits >= phone_hits, F.lit(1)).otherwise(F.lit(2)))


def email_share_sample(spark: SparkSession, tables: Mapping[str, DataFrame],
                       target: int = 12000, seed: int = 17) -> DataFrame:
    """Estimated share of non-NULL values holding an e-mail address, per string
    column, from a uniform Bernoulli sample of rows.

    About ``target`` non-NULL values per column keep the absolute error under
    one percentage point with 95% probability (1.96 * 0.5 / sqrt(n) <= 0.01
    for n >= 9604). One pass counts each column's non-NULL values, which sets the
    fraction of each column, so sparse columns give as many values as full ones.
    Columns with few values are read whole, so their share is exact.
    """
    def build(name: str, df: DataFrame) -> DataFrame | None:
        cols = string_columns(df)
        if not cols:
            return None
        filled = df.agg(*[F.count(column(c)).alias(c) for c in cols]).first()
        picked = df.select(F.rand(seed).alias("__draw"), *[column(c) for c in cols])
        wide = picked.agg(*[F.struct(F.count(drawn).alias("n"), F.count_if(has_email(drawn)).alias("h")).alias(c)
                            for c in cols
                            for drawn in [F.when(F.col("__draw") < min(1.0, 1.2 * target / max(filled[c], 1)), column(c))]])
        return (wide.unpivot([], [column(c) for c in cols], "column_name", "x")
                .select(F.lit(name).alias("table_name"), "column_name",
                        F.when(F.col("x.n") > 0, F.col("x.h") / F.col("x.n")).otherwise(F.lit(0.0)).alias("est_share"),
                        F.col("x.n").cast("bigint").alias("sampled")))
    return _per_table(tables, build)


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """All distinct values of one column in its own type, NULL included."""
    return df.select(column(name).alias("value")).distinct()


def column_samples(df: DataFrame, name: str, n: int = 5) -> DataFrame:
    """The n smallest distinct values of one column in its own type, NULL
    first; planned as a top-k (TakeOrderedAndProject) after the distinct."""
    return distinct_values(df, name).orderBy(F.col("value").asc_nulls_first()).limit(n)
