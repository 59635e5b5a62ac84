"""Exact, mergeable histograms as ordinary tables.

A histogram is a table ``[keys...,] slot, bin, low, high, <counts...>`` with
every slot of its axis present (empty ones hold 0).  Filling is one
``groupBy`` on the slot number: Spark counts per task (partial aggregation)
and shuffles at most ``bins + 3`` rows per task and key, however many events
are read.  Several series -- different selections, values or axes -- are
filled in the same pass.

Dense output without a join: the empty skeleton of each axis (``bins + 3``
rows with zero weight) is unioned into the rows before the aggregation, so
every slot exists; edges are computed from the slot number afterwards.
Per-group histograms whose groups are only known from the data complete each
group from a map of its slot counts instead (see :func:`dense_groups`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.functions.binning import Axis, slot_name

HISTOGRAM_COLUMNS = ("slot", "bin", "low", "high")


def _weight(selection: Column | None) -> Column:
    if selection is None:
        return F.lit(1).cast("long")
    return F.when(F.coalesce(selection, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _skeleton(spark: SparkSession, axis: Axis, count_names: Sequence[str], sum_names: Sequence[str] = ()) -> DataFrame:
    b = F.col("id")
    return spark.range(-1, axis.bins + 2, numPartitions=1).select(
        b.alias("bin"),
        *[F.lit(0).cast("long").alias(n) for n in count_names],
        *[F.lit(0.0).alias(n) for n in sum_names],
    )


def _finish(df: DataFrame, axis: Axis, keys: Sequence[str], count_names: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        F.expr(axis.slot_sql()).alias("slot"),
        "bin",
        F.expr(axis.edge_sql()).alias("low"),
        F.expr(axis.edge_sql(upper=True)).alias("high"),
        *count_names,
    )


def fill(
    df: DataFrame,
    value: Column,
    axis: Axis,
    counts: Mapping[str, Column | None] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Histogram of ``value`` with one count column per selection and one total per weight.

    ``counts`` maps an output column to a boolean selection (``None`` counts
    every row); a NULL selection does not count.  ``sums`` maps one to a
    weight that is added up; NULL adds nothing.  All series share one scan
    and one aggregation.
    """
    counts, sums = dict(counts or {"entries": None}), dict(sums or {})
    names = [*counts, *sums]
    rows = df.select(
        value.alias("value"), *[_weight(s).alias(n) for n, s in counts.items()], *[w.alias(n) for n, w in sums.items()]
    ).select(F.expr(axis.bin_sql("value")).alias("bin"), *names)
    skeleton = _skeleton(df.sparkSession, axis, list(counts), list(sums))
    agg = rows.unionByName(skeleton).groupBy("bin").agg(*[F.sum(n).alias(n) for n in names])
    return _finish(agg, axis, [], names)


def dense_counts(counts: DataFrame, axis: Axis, names: Sequence[str]) -> DataFrame:
    """Sparse counts ``bin, names`` completed to every slot of the axis, with edges."""
    dense = counts.select("bin", *names).unionByName(_skeleton(counts.sparkSession, axis, names))
    return _finish(dense.groupBy("bin").agg(*[F.sum(n).alias(n) for n in names]), axis, [], names)


def fill_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: Column,
    axis: Axis,
    counts: Mapping[str, Column | None] | None = None,
    known_groups: Sequence[tuple] | None = None,
) -> DataFrame:
    """One dense histogram per group of ``keys``.

    With ``known_groups`` (key tuples known up front) their skeletons are
    unioned in before a single aggregation, and every listed group appears
    even without rows.  Otherwise only groups with rows appear: counts are
    aggregated per (group, slot) and completed to every slot by
    :func:`dense_groups`, so the events are read once.
    """
    counts = dict(counts or {"entries": None})
    names = list(counts)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    rows = df.select(*key_cols, value.alias("value"), *[_weight(s).alias(n) for n, s in counts.items()])
    key_names = rows.columns[: len(key_cols)]
    rows = rows.select(*key_names, F.expr(axis.bin_sql("value")).alias("bin"), *names)
    sums = [F.sum(n).alias(n) for n in names]
    if known_groups is not None:
        groups = F.array(
            *[
                F.struct(*[F.lit(v).cast(rows.schema[k].dataType).alias(k) for k, v in zip(key_names, group)])
                for group in known_groups
            ]
        )
        skeleton = (
            df.sparkSession.range(1)
            .select(F.inline(groups))
            .select(
                *key_names,
                F.explode(F.sequence(F.lit(-1).cast("long"), F.lit(axis.bins + 1).cast("long"))).alias("bin"),
                *[F.lit(0).cast("long").alias(n) for n in names],
            )
        )
        dense = rows.unionByName(skeleton).groupBy(*key_names, "bin").agg(*sums)
        return _finish(dense, axis, key_names, names)
    counted = rows.groupBy(*key_names, "bin").agg(*sums)
    dense = dense_groups(counted, key_names, names, F.lit(-1).cast("long"), F.lit(axis.bins + 1).cast("long"))
    return _finish(dense, axis, key_names, names)


def dense_groups(counted: DataFrame, keys: Sequence[str], names: Sequence[str], first: Column, last: Column) -> DataFrame:
    """Complete sparse per-group counts to every slot from ``first`` to ``last``.

    ``counted`` holds (keys, bin, counts) for the slots that occurred.  Each
    group's counts are gathered into a map keyed by slot -- at most one entry
    per slot of its axis, however many events it had -- and the group is
    expanded over its slot range, 0 where the map has no entry.  The counts
    are used once, so the events behind them are read once, and NULL group
    keys need no special handling.  ``first`` and ``last`` may refer to the
    map column ``m`` (e.g. its smallest and largest key).
    """
    per_group = counted.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("bin"), F.struct(*names)))).alias("m")
    )
    expanded = per_group.select(*keys, "m", F.explode(F.sequence(first, last)).alias("bin"))
    return expanded.select(
        *keys,
        "bin",
        *[F.coalesce(F.element_at(F.col("m"), F.col("bin")).getField(n), F.lit(0).cast("long")).alias(n) for n in names],
    )


def histogram(df: DataFrame, value: Column, bins: int, low: float, high: float) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins over [low, high)."""
    return fill(df, value, Axis(bins, low, high))


def histogram_where(
    df: DataFrame, value: Column, bins: int, low: float, high: float, selection: Column
) -> DataFrame:
    """Counts of ``value`` over the rows where ``selection`` holds."""
    return fill(df, value, Axis(bins, low, high), {"entries": selection})


@dataclass(frozen=True)
class Series:
    """One labelled histogram of a set: its key values, value, axis, selection."""

    key: tuple
    value: Column
    axis: Axis
    selection: Column | None = field(default=None)


def fill_set(df: DataFrame, key_names: Sequence[str], series: Sequence[Series], count_name: str = "entries") -> DataFrame:
    """Fill several labelled histograms, each with its own axis, in one pass.

    Every input row emits one (key, value) entry per series whose selection
    holds (an array of structs, filtered, then ``inline``), and one
    ``groupBy`` on (key, slot) counts them all.  When the series share one
    axis the slot is computed once after the explode.  The empty skeletons
    of all series come from one small generated table.  Series with
    different axes stay in long form.
    """
    if not series:
        raise ValueError("no series to fill")
    spark = df.sparkSession
    shared = len({s.axis for s in series}) == 1
    entry_cols = []
    for s in series:
        sel = F.lit(True) if s.selection is None else F.coalesce(s.selection, F.lit(False))
        measured = s.value.cast("double") if shared else s.axis.bin_of(s.value).cast("double")
        entry_cols.append(
            F.struct(
                *[F.lit(v).alias(k) for k, v in zip(key_names, s.key)],
                measured.alias("measured"),
                sel.alias("keep"),
            )
        )
    selected = F.filter(F.array(*entry_cols), lambda e: e.getField("keep"))
    exploded = df.select(F.inline(selected))
    bin_col = F.expr(series[0].axis.bin_sql("measured")) if shared else F.col("measured").cast("long")
    entries = exploded.select(*key_names, bin_col.alias("bin"), F.lit(1).cast("long").alias(count_name))
    keys = F.array(
        *[
            F.struct(*[F.lit(v).alias(k) for k, v in zip(key_names, s.key)], F.lit(s.axis.bins).alias("nb"))
            for s in series
        ]
    )
    skeletons = (
        spark.range(1)
        .select(F.inline(keys))
        .select(
            *key_names,
            F.explode(F.sequence(F.lit(-1).cast("long"), (F.col("nb") + 1).cast("long"))).alias("bin"),
            F.lit(0).cast("long").alias(count_name),
        )
    )
    agg = entries.unionByName(skeletons).groupBy(*key_names, "bin").agg(F.sum(count_name).alias(count_name))
    return _edges_by_series(agg, key_names, series, count_name)


def _edges_by_series(df: DataFrame, key_names: Sequence[str], series: Sequence[Series], count_name: str) -> DataFrame:
    axes = {s.axis for s in series}
    b = F.col("bin")
    if len(axes) == 1:
        axis = next(iter(axes))
        return _finish(df, axis, key_names, [count_name])
    bins_col = low_col = high_col = None
    for s in series:
        match = None
        for k, v in zip(key_names, s.key):
            term = F.col(k) == F.lit(v)
            match = term if match is None else match & term
        if bins_col is None:
            bins_col = F.when(match, F.lit(s.axis.bins))
            low_col = F.when(match, s.axis.low_of(b))
            high_col = F.when(match, s.axis.high_of(b))
        else:
            bins_col = bins_col.when(match, F.lit(s.axis.bins))
            low_col = low_col.when(match, s.axis.low_of(b))
            high_col = high_col.when(match, s.axis.high_of(b))
    return df.select(
        *key_names,
        slot_name(b, bins_col).alias("slot"),
        b.alias("bin"),
        low_col.alias("low"),
        high_col.alias("high"),
        count_name,
    )


def histogram_shifted(
    df: DataFrame, value: Column, shift: float, bins: int, low: float, high: float
) -> DataFrame:
    """Counts of ``value - shift`` on its own axis (whose width need not be whole)."""
    return fill(df, value - F.lit(shift), Axis(bins, low, high))


def histogram_set(df: DataFrame, specs: Mapping[str, Series], label: str = "label") -> DataFrame:
    """Several labelled histograms -- own value, axis and selection each -- in one pass."""
    keyed = [Series((name,), s.value, s.axis, s.selection) for name, s in specs.items()]
    return fill_set(df, [label], keyed)


def count_events(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("events"))


def event_rate(df: DataFrame, time: Column, first: int, last: int, counts: Mapping[str, Column | None] | None = None) -> DataFrame:
    """Events per whole second from ``first`` to ``last``: one bin per second."""
    from diffract.functions.binning import rate_axis

    return fill(df, time, rate_axis(first, last), counts)


def merge_histograms(*hists: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add histograms that share an axis (and key columns), slot by slot."""
    if not hists:
        raise ValueError("nothing to merge")
    union = hists[0]
    for h in hists[1:]:
        union = union.unionByName(h)
    counts = [c for c in union.columns if c not in set(keys) | set(HISTOGRAM_COLUMNS)]
    return union.groupBy(*keys, "bin").agg(
        F.first("slot").alias("slot"),
        F.max("low").alias("low"),
        F.max("high").alias("high"),
        *[F.sum(c).cast("long").alias(c) for c in counts],
    ).select(*keys, *HISTOGRAM_COLUMNS, *counts)


def overlay_histograms(hists: Mapping[str, DataFrame], count_name: str = "entries", wide: bool = False) -> DataFrame:
    """Line several labelled histograms up in one table.

    Long form (default): ``label, slot, bin, low, high, <count_name>``, which
    suits series on different axes.  ``wide=True`` is for series sharing one
    axis: one row per slot with one count column per label (a pivot over the
    known labels, so no extra pass to find them).
    """
    out = None
    for label, h in hists.items():
        labelled = h.select(F.lit(label).alias("label"), *HISTOGRAM_COLUMNS, F.col(count_name).alias(count_name))
        out = labelled if out is None else out.unionByName(labelled)
    if not wide:
        return out
    labels = list(hists)
    return (
        out.groupBy(*HISTOGRAM_COLUMNS)
        .pivot("label", labels)
        .agg(F.sum(count_name))
        .select(*HISTOGRAM_COLUMNS, *[F.coalesce(F.col(lb), F.lit(0)).cast("long").alias(lb) for lb in labels])
    )


def histogram_auto(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Histogram whose range is the smallest to largest non-null value.

    ``bins`` equal bins over [m, M], the last bin including M; constant input
    gives one bin [m, m]; no values give no rows.  The range is a scalar
    subquery (one global aggregate, computed once and inlined), so no value
    passes through the driver and no join is planned; the events are read
    twice, once for the range and once to count.
    """
    if int(bins) != bins or bins < 1:
        raise ValueError(f"bins must be a positive integer, got {bins}")
    v = value.cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = values.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("r")).scalar()
    # Referenced once; the range then travels with the rows as a column.
    with_range = values.select("v", rng.alias("r"))
    lo, hi = F.col("r.lo"), F.col("r.hi")
    w = (hi - lo) / F.lit(float(bins))
    spread = hi > lo
    binned = with_range.select(
        "r",
        F.when(spread, F.least(F.floor((F.col("v") - lo) / w), F.lit(bins - 1).cast("long")))
        .otherwise(F.lit(0).cast("long"))
        .alias("bin"),
    )
    counted = binned.groupBy("r", "bin").agg(F.count(F.lit(1)).alias("entries"))
    nb = F.when(spread, F.lit(bins)).otherwise(F.lit(1)).cast("long")
    dense = dense_groups(counted, ["r"], ["entries"], F.lit(0).cast("long"), nb - 1)
    b = F.col("bin")
    return dense.select(
        "bin",
        F.when(spread, lo + b * w).otherwise(lo).alias("low"),
        F.when(spread, lo + (b + 1) * w).otherwise(hi).alias("high"),
        "entries",
    )


def histogram_2d(
    df: DataFrame, x: Column, y: Column, x_axis: Axis, y_axis: Axis, names: tuple[str, str] = ("ix", "iy")
) -> DataFrame:
    """Sparse two-dimensional histogram: cells with entries, in-range values only."""
    bx = x_axis.bin_of(x)
    by = y_axis.bin_of(y)
    cells = df.select(bx.alias("bx"), by.alias("by")).where(
        (F.col("bx") >= 0) & (F.col("bx") < x_axis.bins) & (F.col("by") >= 0) & (F.col("by") < y_axis.bins)
    )
    return cells.groupBy("bx", "by").agg(F.count(F.lit(1)).alias("entries")).select(
        F.col("bx").cast("int").alias(names[0]), F.col("by").cast("int").alias(names[1]), "entries"
    )
