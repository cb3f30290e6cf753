"""Missing-value strategies applied before association scoring or training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRATEGIES = ("replace", "drop_samples", "drop_features", "skip")
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _numeric_fields(df: DataFrame, cols=None):
    names = set(cols) if cols is not None else None
    return [f for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and (names is None or f.name in names)]


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def apply_nan_strategy(df: DataFrame, strategy: str = "replace", value: float = 0.0, cols=None) -> DataFrame:
    """Replace missing values, drop incomplete rows, drop incomplete columns, or skip.

    Missing means null, or NaN in a floating column; only numeric columns are
    considered.  'drop_features' finds the incomplete columns with one aggregate.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    fields = _numeric_fields(df, cols)
    if strategy == "skip" or not fields:
        return df
    if strategy == "replace":
        repl = {}
        for f in fields:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.nanvl(c, F.lit(value).cast(f.dataType))
            repl[f.name] = F.coalesce(c, F.lit(value).cast(f.dataType))
        return df.withColumns(repl)
    if strategy == "drop_samples":
        any_missing = F.greatest(*[_is_missing(f) for f in fields]) if len(fields) > 1 else _is_missing(fields[0])
        return df.filter(~any_missing)
    flags = df.agg(*[F.bool_or(_is_missing(f)).alias(f.name) for f in fields]).first()
    return df.drop(*[f.name for f in fields if flags[f.name]])


def impute_long(long: DataFrame, strategy: str = "replace", value: float = 0.0, key: str = "user_id") -> DataFrame:
    """The same strategies on a long (key, feature, value) table."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    missing = F.col("value").isNull() | F.isnan("value")
    if strategy == "skip":
        return long
    if strategy == "replace":
        return long.withColumn("value", F.when(missing, F.lit(value)).otherwise(F.col("value")).cast("double"))
    group = key if strategy == "drop_samples" else "feature"
    incomplete = long.filter(missing).select(group).distinct()
    return long.join(incomplete, group, "left_anti")
