"""Feature rows for unseen horizon dates.

Calendar features take the horizon date's own values. Every other feature
takes its mean over history dates with the same month and day of month. A
month and day that never occur in history (such as February 29) is filled by
linear interpolation between neighbouring horizon dates, edge-filled at the
ends, and 0 when a feature has no value at all. The forecast never feeds
back into the lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import config
from tidecast.operators.calendar import calendar_columns
from tidecast.operators.interpolate import interpolate_linear


def horizon_rows(history: DataFrame, keys: Sequence[str] = (), start=config.HORIZON_START,
                 end=config.HORIZON_END) -> DataFrame:
    """(keys, date) for every series of ``history`` and every horizon date."""
    keys = list(keys)
    seq = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    if keys:
        return history.select(*keys).distinct().select(*keys, seq)
    return history.sparkSession.range(1).select(seq)


def future_feature_rows(history: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
                        start=config.HORIZON_START, end=config.HORIZON_END,
                        calendar: Sequence[str] = config.CALENDAR_COLUMNS,
                        origin_year: int = config.ORIGIN_YEAR, calendar_values: str = "true") -> DataFrame:
    """Long-form (keys, date, feature, value) rows of ``features`` for the horizon; never null.

    ``calendar_values="zero"`` sets every calendar feature except month and
    day of month to 0, which reproduces forecasts made by a method that lost
    those columns in its merge; the default uses each date's true values.
    """
    keys = list(keys)
    cal_feats = [f for f in features if f in set(calendar)]
    other = [f for f in features if f not in set(calendar)]
    horizon = horizon_rows(history, keys, start, end)
    cal = horizon.select(*keys, "date", *calendar_columns("date", origin_year))
    parts = []
    if cal_feats:
        kept = ("month", "day_of_month")
        cal_cols = [
            (F.col(f).cast("double") if calendar_values == "true" or f in kept else F.lit(0.0)).alias(f)
            for f in cal_feats
        ]
        parts.append(cal.select(*keys, "date", *cal_cols).unpivot([*keys, "date"], cal_feats, "feature", "value"))
    if other:
        profile = history.groupBy(*keys, F.month("date").alias("_m"), F.dayofmonth("date").alias("_d")).agg(
            *[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in other]
        )
        h = horizon.select(*keys, "date", F.month("date").alias("_m"), F.dayofmonth("date").alias("_d"))
        joined = h.join(profile, [*keys, "_m", "_d"], "left").drop("_m", "_d")
        long = joined.unpivot([*keys, "date"], list(other), "feature", "value")
        filled = interpolate_linear(long, "value", "date", [*keys, "feature"])
        parts.append(filled.select(*keys, "date", "feature", F.coalesce("value", F.lit(0.0)).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def to_wide(long: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pivot long (keys, date, feature, value) rows back to one column per feature, in order."""
    keys = list(keys)
    wide = long.groupBy(*keys, "date").pivot("feature", list(features)).agg(F.first("value"))
    return wide.select(*keys, "date", *[F.col(f"`{f}`") for f in features])
