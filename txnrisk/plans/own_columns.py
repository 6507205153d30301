"""Training on a table with custom feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.frames import spread
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.features import is_labelled
from txnrisk.models.bundle import ModelBundle
from txnrisk.models.comparison import oversampled_training
from txnrisk.operators.sampling import count_classes
from txnrisk.operators.splits import Splits
from txnrisk.plans.explanation import write_importances
from txnrisk.plans.training import ROW_COLUMNS, build_bundle, predict_all, train_forest
from txnrisk.schema import FRAUD, ID, LABEL, require_columns
from txnrisk.settings import TrainingSettings


def train_and_score(
    payments: DataFrame,
    output_dir: str,
    settings: TrainingSettings | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a forest on oversampled training data, save it, and score all rows with the saved bundle.

    ``payments`` requires ``txn_id`` and ``is_fraud``. If ``settings`` is omitted, all other columns
    except ``merchant_id`` are features. The ``bundle`` directory and the top feature importances
    are written to ``output_dir``. The result includes each row's preprocessed ``features`` as a
    map keyed by name, and ``fit_frauds``, the count of real and synthetic fraud rows in training.
    """
    spark = payments.sparkSession
    bundle_dir = f"{output_dir}/bundle"
    require_columns(payments, (ID, LABEL))
    settings = settings or TrainingSettings.for_columns_of(payments)
    splits = Splits.prepare(payments.where(is_labelled()), seed, settings).stored()
    train_df = oversampled_training(splits)
    build_bundle(train_forest(splits, rows=train_df), splits).save(spark, bundle_dir)

    bundle = ModelBundle.load(spark, bundle_dir)
    write_importances(bundle.model, output_dir, settings.top_features)
    return predict_all(bundle, spread(payments), splits).select(
        *ROW_COLUMNS,
        F.map_from_arrays(F.lit(list(bundle.preparation.features)), "features").alias(
            "features"
        ),
        F.lit(count_classes(train_df)[FRAUD]).cast("bigint").alias("fit_frauds"),
        *("score", "threshold", "prediction"),
    )
