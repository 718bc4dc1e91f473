"""Per-device statistics, the two-sigma outlier mask and the opt-in back-fill.

Design for skew: a single device may hold a large share of all readings, so
nothing here partitions rows by device alone.  Statistics are a grouped
aggregate (partial aggregation happens map-side, so a hot device costs one
small partial row per task), and the mask joins those statistics back to
the rows instead of using a ``Window.partitionBy(device)``, which would put
every reading of a device into one task.  The statistics (one row per
device) are written once to the shared work area, so the planner sees
their exact size: it broadcasts them while they are under the broadcast
threshold, and otherwise falls back to a shuffle join in which adaptive
execution splits a hot device's partition.

Masking rule, per group and measure: NaN counts as missing; with ``m`` the
mean and ``s`` the sample standard deviation of the group's present values,
a value stays when ``s`` is finite and ``m - 2s <= v <= m + 2s``, otherwise
it becomes NULL.  A lone value is masked, equal values all stay, one
infinite value masks the whole group, and values exactly on a bound stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.wire import nan_to_null
from sensorlake.operators.slices import SLICE, add_ordered_slices
from sensorlake.session import materialize
from sensorlake.schema import MEASURES

# Width of the band in standard deviations.
DEFAULT_SIGMAS = 2.0

# When n*sum(x^2) - sum(x)^2 keeps at least this share of n*sum(x^2), the
# sums decide the band test; below it (a mean far larger than the spread) the
# group is summed once more around a point near its mean.
_CANCELLATION_LIMIT = 1e-6

# A power of two, so that scaling by it loses no digits, and the magnitude below which squares need it.
_SCALE = 2.0 ** 540
_SMALLEST_SQUARED = 2.0 ** -400


def _stat(measure: str, stat: str) -> str:
    return f"{measure}__{stat}"


def measure_stats(readings: DataFrame, by: Sequence[str] = ("device",), measures: Sequence[str] = MEASURES,
                  sigmas: float | None = DEFAULT_SIGMAS) -> DataFrame:
    """One wide row per group with the moments every mask decision needs, as a small written table.

    Per measure: ``n`` present values, their mean and sample deviation, the
    minimum, the maximum and the number of infinite values.  NaN is excluded
    like NULL.  ``sum`` and ``sumsq`` add up ``v * scale - pivot``.

    Most groups are summed as they are (scale 1, pivot 0).  Where squares would
    leave the range of a double, or a mean far larger than the spread would
    cancel all digits, a second pass sums just those groups anew (the latter
    only where a band of ``sigmas`` could mask a value; None for no band).  The pivot
    has few digits, so taking it off rounds nothing, and sums that are exact
    for values around 0 are exact for the same values around any mean.
    """
    aggs: list[Column] = []
    for m in measures:
        v = nan_to_null(m)
        finite = F.when(~v.isin(float("inf"), float("-inf")), v)
        aggs += [
            F.count(v).alias(_stat(m, "n")),
            F.sum(finite).alias(_stat(m, "sum")),
            F.sum(finite * finite).alias(_stat(m, "sumsq")),
            F.avg(v).alias(_stat(m, "mean")),
            F.stddev_samp(finite).alias(_stat(m, "sd")),
            F.min(v).alias(_stat(m, "min")),
            F.max(v).alias(_stat(m, "max")),
            F.count(F.when(v.isin(float("inf"), float("-inf")), True)).alias(_stat(m, "ninf")),
        ]
    stats = materialize(readings.groupBy(*by).agg(*aggs), "measure-stats")
    stats = stats.withColumns({_stat(m, "anew"): _needs_second_pass(m, sigmas) for m in measures})
    special = stats.where(reduce(or_, (F.col(_stat(m, "anew")) for m in measures)))
    if special.isEmpty():
        return stats.withColumns({_stat(m, c): F.lit(x) for m in measures for c, x in (("scale", 1.0), ("pivot", 0.0))})
    return _summed_anew(readings, stats, special, by, measures)


def _can_mask(m: str, sigmas: float) -> Column:
    """Whether a group is large enough for a value outside its band: no value lies further than (n - 1) / sqrt(n) deviations from the mean."""
    n = F.col(_stat(m, "n")).cast("double")
    return (n - 1) * (n - 1) > sigmas * sigmas * n


def _needs_second_pass(m: str, sigmas: float | None) -> Column:
    n, s, q = (F.col(_stat(m, c)) for c in ("n", "sum", "sumsq"))
    spreads = (n >= 2) & (F.col(_stat(m, "ninf")) == 0) & (F.col(_stat(m, "min")) < F.col(_stat(m, "max")))
    cancels = F.lit(False) if sigmas is None else _can_mask(m, sigmas) & ~(n * q - s * s > _CANCELLATION_LIMIT * n * q)
    return F.coalesce(spreads & (_is_large(m) | _is_small(m) | cancels), F.lit(False))


def _summed_anew(readings: DataFrame, stats: DataFrame, special: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``stats`` with the moments of the ``special`` groups taken around a pivot and at a scale of their own."""
    frame = {}
    for m in measures:
        sd, spread = F.col(_stat(m, "sd")), F.col(_stat(m, "max")) - F.col(_stat(m, "min"))
        step = F.pow(F.lit(2.0), F.floor(F.log2(F.when(sd > 0, sd).otherwise(spread))).cast("double"))
        anew, extreme = F.col(_stat(m, "anew")), _is_large(m) | _is_small(m)
        frame[_stat(m, "scale")] = F.when(anew & _is_large(m), 1 / _SCALE).when(anew & _is_small(m), _SCALE).otherwise(1.0)
        frame[_stat(m, "pivot")] = F.when(anew & ~extreme, F.rint(F.col(_stat(m, "mean")) / step) * step).otherwise(0.0)
    frame = special.select(*by, *(c.alias(name) for name, c in frame.items()))
    aggs = []
    for m in measures:
        scaled = nan_to_null(m) * F.col(_stat(m, "scale"))
        off = scaled - F.col(_stat(m, "pivot"))
        aggs += [F.sum(off).alias(_stat(m, "sum")), F.sum(off * off).alias(_stat(m, "sumsq")), F.avg(scaled).alias(_stat(m, "mean")),
                 F.stddev_samp(scaled).alias(_stat(m, "sd")), *(F.first(_stat(m, c)).alias(_stat(m, c)) for c in ("scale", "pivot"))]
    rows = _join_stats(readings, frame, by, "inner")
    anew = materialize(rows.groupBy(*by).agg(*aggs), "measure-stats-anew")
    joined = _join_stats(stats, anew.withColumnsRenamed({c: f"anew_{c}" for c in anew.columns if c not in by}), by)
    merged = {}
    for m in measures:
        scale = F.coalesce(f"anew_{_stat(m, 'scale')}", F.lit(1.0))
        use = F.col(_stat(m, "anew"))
        merged |= {_stat(m, c): F.when(use, F.col(f"anew_{_stat(m, c)}")).otherwise(F.col(_stat(m, c))) for c in ("sum", "sumsq")}
        merged |= {_stat(m, c): F.when(use, F.col(f"anew_{_stat(m, c)}") / scale).otherwise(F.col(_stat(m, c))) for c in ("mean", "sd")}
        merged |= {_stat(m, "scale"): scale, _stat(m, "pivot"): F.coalesce(f"anew_{_stat(m, 'pivot')}", F.lit(0.0))}
    return joined.select(*stats.columns[:len(by)], *(merged.get(c, F.col(c)).alias(c) for c in [
        *stats.columns[len(by):], *(_stat(m, c) for m in measures for c in ("scale", "pivot"))]))


def _largest(m: str) -> Column:
    return F.greatest(F.abs(F.col(_stat(m, "min"))), F.abs(F.col(_stat(m, "max"))))


def _is_large(m: str) -> Column:
    """Whether squares of the group's values may overflow."""
    return _largest(m) > 1 / _SMALLEST_SQUARED


def _is_small(m: str) -> Column:
    """Whether squares of the group's values may vanish."""
    return _largest(m) < _SMALLEST_SQUARED


def _mean(m: str) -> Column:
    lo, hi = F.col(_stat(m, "min")), F.col(_stat(m, "max"))
    return F.when(lo == hi, lo).otherwise(F.col(_stat(m, "mean")))


def _std(m: str) -> Column:
    n, ninf = F.col(_stat(m, "n")), F.col(_stat(m, "ninf"))
    lo, hi = F.col(_stat(m, "min")), F.col(_stat(m, "max"))
    return (
        F.when((n < 2) | (ninf > 0), F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(F.col(_stat(m, "sd")))
    )


def device_stats(readings: DataFrame, by: Sequence[str] = ("device",), measures: Sequence[str] = MEASURES,
                 sigmas: float = DEFAULT_SIGMAS, with_bounds: bool = False) -> DataFrame:
    """Long table ``(*by, measure, n, mean, std[, lo, hi])``, one row per group and measure.

    ``std`` is the sample deviation, NULL below two values or with an
    infinite value, and exactly 0 when all values are equal.  The band is
    ``mean -+ sigmas*std`` and collapses to the common value for a constant
    group.
    """
    return stats_in_rows(measure_stats(readings, by, measures, sigmas=None), by, measures, sigmas, with_bounds)


def stats_in_rows(stats: DataFrame, by: Sequence[str] = ("device",), measures: Sequence[str] = MEASURES,
                  sigmas: float = DEFAULT_SIGMAS, with_bounds: bool = False) -> DataFrame:
    """The result of :func:`measure_stats` in the long form of :func:`device_stats`."""
    rows = []
    for m in measures:
        mean, std = _mean(m), _std(m)
        fields = [F.lit(m).alias("measure"), F.col(_stat(m, "n")).alias("n"),
                  F.when(F.col(_stat(m, "n")) > 0, mean).alias("mean"), std.alias("std")]
        if with_bounds:
            fields += [(mean - F.lit(sigmas) * std).alias("lo"), (mean + F.lit(sigmas) * std).alias("hi")]
        rows.append(F.struct(*fields))
    return (
        stats.select(*by, F.explode(F.array(*rows)).alias("s"))
        .select(*by, "s.*")
    )


def sigma_bounds(readings: DataFrame, by: Sequence[str] = ("device",), measures: Sequence[str] = MEASURES,
                 sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Band ``(*by, measure, lo, hi)`` per group and measure; NULL where the deviation is undefined."""
    return device_stats(readings, by, measures, sigmas, with_bounds=True).select(*by, "measure", "lo", "hi")


def band_constants(stats: DataFrame, by: Sequence[str], measures: Sequence[str] = MEASURES,
                   sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Per group and measure, the few constants the row-level band test needs.

    Computed once per group, so each row only does a handful of
    multiplications and comparisons.  For data whose sums are exact (small
    integers or dyadic fractions, around any mean) the test ``(n*u - S)^2 *
    (n-1) <= k^2 * n * (n*Q - S^2)`` is exact whatever the order of summation,
    so a value exactly on a bound is kept on any partitioning.  Only groups
    that are extreme and flat at once are compared by the stable mean and
    deviation instead.
    """
    k2 = F.lit(sigmas * sigmas)
    cols = [F.col(b) for b in by]
    for m in measures:
        n, s, q, scale = (F.col(_stat(m, c)).cast("double") for c in ("n", "sum", "sumsq", "scale"))
        spread = n * q - s * s
        usable = (n >= 2) & (F.col(_stat(m, "ninf")) == 0)
        constant = F.col(_stat(m, "min")) == F.col(_stat(m, "max"))
        by_sums = spread > F.lit(_CANCELLATION_LIMIT) * n * q
        sd = F.col(_stat(m, "sd")) * scale
        cols += [
            scale.alias(_stat(m, "scale")),
            F.when(by_sums, F.col(_stat(m, "pivot"))).otherwise(0.0).alias(_stat(m, "pivot")),
            # A constant group keeps every present value, whatever the sums say.
            F.when(constant, 0.0).when(by_sums, n).otherwise(1.0).alias(_stat(m, "times")),
            F.when(constant, 0.0).when(by_sums, s).otherwise(F.col(_stat(m, "mean")) * scale).alias(_stat(m, "centre")),
            F.when(by_sums, n - 1).otherwise(1.0).alias(_stat(m, "weight")),
            F.when(~usable, -1.0).when(constant, 0.0).when(by_sums, k2 * n * spread).otherwise(k2 * sd * sd).alias(_stat(m, "limit")),
        ]
    return stats.select(*cols)


def keeps_value(m: str) -> Column:
    """True when the row's present value of ``m`` lies inside its group's band.

    Expects the columns of :func:`band_constants` next to the value.  One short
    formula serves all groups, so the generated code stays small enough to be
    compiled.
    """
    v = nan_to_null(m)
    off = (v * F.col(_stat(m, "scale")) - F.col(_stat(m, "pivot"))) * F.col(_stat(m, "times")) - F.col(_stat(m, "centre"))
    return F.coalesce(off * off * F.col(_stat(m, "weight")) <= F.col(_stat(m, "limit")), F.lit(False))


def _join_stats(readings: DataFrame, stats: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    cond = None
    renamed = stats.select(*[F.col(b).alias(f"__k_{b}") for b in by],
                           *[c for c in stats.columns if c not in by])
    for b in by:
        c = readings[b].eqNullSafe(renamed[f"__k_{b}"])
        cond = c if cond is None else cond & c
    return readings.join(renamed, cond, how)


def mask_outliers(readings: DataFrame, by: Sequence[str] = ("device",), measures: Sequence[str] = MEASURES,
                  sigmas: float = DEFAULT_SIGMAS, flag_suffix: str | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Every input row, with each measure value outside its group's band set to NULL.

    Columns and row count are unchanged; NaN becomes NULL as well.  With
    ``flag_suffix`` set, a boolean ``<measure><suffix>`` column per measure
    tells whether a present value was removed by the mask.  ``stats`` may bring
    the :func:`measure_stats` of the same readings, so that they are not read
    for them again.
    """
    stats = measure_stats(readings, by, measures, sigmas) if stats is None else stats
    stats = materialize(band_constants(stats, by, measures, sigmas), "band-stats")
    joined = _join_stats(readings, stats, by)
    replaced = {}
    for m in measures:
        keep = keeps_value(m)
        replaced[m] = F.when(keep, F.col(m))
        if flag_suffix is not None:
            replaced[m + flag_suffix] = nan_to_null(m).isNotNull() & ~keep
    out = joined.withColumns(replaced)
    extra = [m + flag_suffix for m in measures] if flag_suffix is not None else []
    return out.select(*readings.columns, *extra)


def backfill_next_valid(df: DataFrame, order: Sequence[str], by: Sequence[str] = ("device",),
                        measures: Sequence[str] = MEASURES, slices: int | None = None) -> DataFrame:
    """Fill each NULL measure with the group's nearest later non-NULL value.

    Rows are ordered by ``order`` within each group; ``order`` must end in a
    unique tie-breaker, and the group columns ``by`` must not be NULL.  A
    value with no later valid value stays NULL.

    A window over a whole device would run in one task, so the fill works in
    two levels: first inside ordered slices of bounded size (see
    :mod:`sensorlake.operators.slices`), then a small per-slice summary
    carries the first valid value of later slices into the gaps left at the
    end of each slice.
    """
    rows = add_ordered_slices(df, by, order, slices)
    slice_keys = [*by, SLICE]
    desc = [F.col(c).desc() for c in order]
    inside = Window.partitionBy(*slice_keys).orderBy(*desc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"__local_{m}": F.last(m, ignorenulls=True).over(inside) for m in measures})

    # First valid value of each measure per slice: a min over (order, value) structs.
    firsts = rows.groupBy(*slice_keys).agg(
        *[F.min(F.when(F.col(m).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(m).alias("v"))))["v"]
          .alias(f"__first_{m}") for m in measures]
    )
    later = Window.partitionBy(*by).orderBy(F.col(SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(
        *slice_keys,
        *[F.last(f"__first_{m}", ignorenulls=True).over(later).alias(f"__carry_{m}") for m in measures],
    )
    # A plain equi-join on the window's own keys keeps the rows where they are.
    joined = rows.join(carry, slice_keys, "left")
    filled = joined.withColumns({m: F.coalesce(F.col(f"__local_{m}"), F.col(f"__carry_{m}")) for m in measures})
    return filled.select(*df.columns)
