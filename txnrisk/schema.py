"""Column names and table schemas shared by every job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, NumericType

from txnrisk.errors import ColumnTypeError, MissingColumnsError

ID = "txn_id"
MERCHANT = "merchant_id"
LABEL = "is_fraud"
LEGIT, FRAUD = 0, 1

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
PAYMENT_COLUMNS = ("time_s", *COMPONENTS, "amount")

# Model input features, in order. Only amount and time are standardised.
HOUR = "hour_of_day"
FEATURES = ("amount", "time_s", *COMPONENTS, HOUR)
SCALED_FEATURES = ("amount", "time_s")

# Maps column names to CSV header names.
CSV_NAMES = {
    "time_s": "Time",
    **{name: name.upper() for name in COMPONENTS},
    "amount": "Amount",
    LABEL: "Class",
    "fraud_probability": "Fraud_Probability",
    "prediction": "Prediction",
    "verdict": "Label",
}

PAYMENT_FIELDS = ", ".join(f"{name} double" for name in PAYMENT_COLUMNS)

# Explicit schemas for the tables that are also read as streams.
STREAM_SCHEMAS = {
    "card_txns": f"txn_id bigint, merchant_id bigint, {PAYMENT_FIELDS}, is_fraud int",
    "score_requests": (
        "request_id bigint, sent_at timestamp, received_at timestamp, threshold double, "
        + PAYMENT_FIELDS
    ),
    "score_log": (
        "score_id bigint, model_name string, txn_id bigint, scored_at timestamp, "
        "proba array<double>, margin double"
    ),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing any of the given columns."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"The input lacks these columns: {', '.join(missing)}"
        )


def require_numeric_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast if any of the given columns is missing or non-numeric."""
    require_columns(df, columns)
    types = {field.name: field.dataType for field in df.schema}
    non_numeric = [
        name for name in columns if not isinstance(types[name], (NumericType, NullType))
    ]
    if non_numeric:
        raise ColumnTypeError(
            f"These feature columns are not numeric: {', '.join(non_numeric)}"
        )
