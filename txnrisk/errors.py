"""Exceptions raised by jobs for invalid input, as opposed to cluster failures."""


class TxnRiskError(Exception):
    """Base class for txnrisk exceptions."""


class InputNotFoundError(TxnRiskError, FileNotFoundError):
    """An input path does not match any files."""


class ModelNotFoundError(TxnRiskError, FileNotFoundError):
    """A saved model is missing or incomplete."""


class MissingColumnsError(TxnRiskError, ValueError):
    """A table is missing columns that the job references by name."""


class TrainingDataError(TxnRiskError, ValueError):
    """The training data is unsuitable for fitting the requested model."""


class ColumnTypeError(TxnRiskError, TypeError):
    """A feature column is not numeric."""


class NotConvergedError(TxnRiskError, ArithmeticError):
    """An iterative fit or estimate reached its iteration limit before converging."""


class ConfigurationError(TxnRiskError, RuntimeError):
    """The Spark session is missing a required configuration setting."""
