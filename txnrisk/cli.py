"""Command-line interface. Run with ``python -m txnrisk <command>`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from txnrisk.errors import TxnRiskError
from txnrisk.plans import explanation, files, profiling, scoring, selection
from txnrisk.session import build_session
from txnrisk.streaming import folder_watch, serving

# Maps each command to its job function and the help text for its --data option.
_TRAINING_COMMANDS = {
    "ingest": (files.ingest_csv_files, "labelled CSV files"),
    "profile": (profiling.profile_report, "a data folder"),
    "train": (
        selection.train_and_publish,
        "a data folder, a Parquet table or labelled CSV files",
    ),
}
_SCORING_COMMANDS = {
    "score": (scoring.scored_csv_export, "a data folder"),
    "score-files": (files.score_csv_files, "CSV files of payments"),
    "score-uploads": (files.batch_score_uploads, "a data folder"),
    "score-requests": (serving.stream_score_requests, "a data folder"),
    "watch": (folder_watch.watch_folder, "the folder in which CSV files arrive"),
    "explain": (explanation.explain_bundle, "a data folder"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    job, data_path, master = (options.pop(name) for name in ("job", "data", "master"))
    try:
        job(build_session(master), data_path, **options).show()
    except TxnRiskError as error:
        parser.exit(1, f"txnrisk: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Fraud detection with Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; by default Spark's own choice"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (job, data_help) in (_TRAINING_COMMANDS | _SCORING_COMMANDS).items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help=data_help)
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="where to write"
        )
        if name in _SCORING_COMMANDS:
            subparser.add_argument(
                "--model", dest="model_dir", required=True, help="a saved bundle"
            )
        if job is files.score_csv_files:
            subparser.add_argument(
                "--threshold", type=float, help="by default the bundle's own"
            )
    return parser
