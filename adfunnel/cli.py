"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from adfunnel.plans import (
    behavior,
    click_data,
    click_models,
    click_quality,
    factor_models,
    feature_stores,
    ingest,
    publishing,
    recall,
    recall_quality,
    refresh,
    runs,
    serving,
)
from adfunnel.session import build_session
from adfunnel.streaming import actions, answering, impressions, loading

Jobs = Mapping[str, Callable[..., DataFrame]]

JOB_MODULES = (
    runs,
    refresh,
    ingest,
    publishing,
    behavior,
    factor_models,
    recall,
    recall_quality,
    click_data,
    click_models,
    click_quality,
    feature_stores,
    serving,
    loading,
    actions,
    impressions,
    answering,
)

OPTION_HELP = {
    "data_dir": "folder of input tables; with several, as in run,data, the first to have one wins",
    "out_dir": "folder for the job's tables, reports and checkpoints",
    "model_dir": "a saved model to use in place of the one in the input tables",
    "store_dir": "an output folder whose stores replace the tables of candidates and features",
    "landing_dir": "folder of the delivered files, if they aren't among the input tables",
    "counts_dir": "a table of action counts to use in place of the log",
    "checkpoint_dir": "where the fit keeps its progress; next to the model if not given",
    "overwrite": "replace what an earlier run saved",
    "seed": "fixes every random choice",
    "n_factors": "length of the vectors",
    "penalty": "strength of the penalty on squared weights",
    "cutoff": "the last epoch second before the test day",
    "history_end": "only actions before this epoch second are rated",
    "batch": "number of this batch of the log; a number is applied only once",
    "share": "the share of all rows from which an id counts as heavy",
    "strict": "fail on an invalid request",
    "user_id": "the user to recommend ads to",
    "pid": "the placement",
    "n": "the number of ads wanted",
    "every": "keep running and look for new files this often, as in '30 seconds'",
    "batch_bytes": "the most bytes of waiting files that one batch takes",
    "half_life": "the number of later impressions after which an impression counts half",
}


def get_jobs() -> Jobs:
    """Return the jobs registered in each module's ``JOBS``, keyed by name."""
    return {job.__name__: job for module in JOB_MODULES for job in module.JOBS}


def build_parser(
    offered: Jobs | None = None, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adfunnel", description="Recall and rank display ads."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, option_help[parameter.name])
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, help_text: str
) -> None:
    option = "--" + param.name.replace("_", "-")
    value_type = (typing.get_args(param.annotation) or [param.annotation])[0]
    default = param.default
    if value_type is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    elif default is param.empty:
        parser.add_argument(option, type=value_type, required=True, help=help_text)
    else:
        help_text += "" if default is None else f" (default: {default})"
        parser.add_argument(option, type=value_type, default=default, help=help_text)


def main(
    argv: Sequence[str] | None = None,
    offered: Jobs | None = None,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    options = vars(build_parser(offered, option_help).parse_args(argv))
    job = (offered or get_jobs())[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("adfunnel").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
