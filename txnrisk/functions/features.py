"""Raw model features derived from the payment columns.

These expressions are repeated for every feature, so each is passed to Spark as one SQL string.
Building them from ``Column`` operations would take hundreds of calls into the JVM per job.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import FEATURES, FRAUD, HOUR, LABEL, LEGIT

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The modulo yields NaN for both infinite and NaN times, so nanvl handles both.
_HOUR_SQL = (
    f"pmod(floor(nanvl(time_s % {SECONDS_PER_DAY}D, NULL) / {SECONDS_PER_HOUR}), 24)"
)


def finite_or_default(expression: str, default: float | None = None) -> Column:
    """Cast a column or SQL expression to double, using ``default`` for null, NaN or infinity.

    Spark orders NaN above infinity, so one comparison rules out all three.
    """
    value = f"double({expression})"
    fallback = "NULL" if default is None else f"double('{float(default)!r}')"
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, {fallback})")


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23) for ``time_s``; negative times wrap around."""
    return F.expr(_HOUR_SQL).cast("int")


def raw_feature(name: str, default: float | None = None) -> Column:
    """Return an unscaled feature, filling missing values with ``default``."""
    return finite_or_default(_feature_sql(name), default)


def raw_features(names: Sequence[str] = FEATURES) -> list[Column]:
    """Return unscaled feature columns, each aliased to its feature name."""
    return [raw_feature(name).alias(name) for name in names]


def feature_values(names: Sequence[str]) -> Column:
    """Assemble the raw features into one array, preserving NaN and infinite values."""
    return F.expr(
        f"array({', '.join(f'double({_feature_sql(name)})' for name in names)})"
    )


def count_missing(names: Sequence[str]) -> Column:
    """Count the named features that are null, NaN or infinite in each row."""
    finite_values = F.filter(
        feature_values(names), lambda value: F.abs(value) < math.inf
    )
    return len(names) - F.size(finite_values)


def unpack_features(names: Sequence[str] = FEATURES) -> list[Column]:
    """Unpack the ``features`` array into named columns."""
    return [
        F.expr(f"get(features, {index}) AS {name}") for index, name in enumerate(names)
    ]


def is_labelled() -> Column:
    """Return whether a payment is labelled as legitimate or fraudulent."""
    return F.col(LABEL).isin(LEGIT, FRAUD)


def _feature_sql(name: str) -> str:
    return _HOUR_SQL if name == HOUR else f"`{name}`"
