"""Command-line interface: ``python -m tractlens JOB --data-dir FOLDER [options]``.

Each job's options are derived from its function signature.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from tractlens.catalog import Job, get_all_jobs
from tractlens.errors import TractlensError
from tractlens.session import build_session
from tractlens.sources.releases import publishing

_SHOWN_ROWS = 40


def _county(text: str) -> tuple[int, int]:
    state, county = text.split(":")
    return int(state), int(county)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "data_dir": {
        "nargs": "+",
        "help": "folders with the input tables, searched in order",
    },
    "output_dir": {"help": "where the job publishes its tables"},
    "state": {"type": int, "help": "state code of the study area"},
    "metro": {"type": int, "help": "metro code of the study area"},
    "counties": {
        "type": _county,
        "nargs": "*",
        "metavar": "STATE:COUNTY",
        "help": "as in 17:31",
    },
    "types": {"nargs": "*", "help": "delinquency types"},
    "names": {"nargs": "*", "help": "county names, as county_options lists them"},
    "table": {"help": "name of an input table"},
    "file_name": {"help": "path of a file within its delivery"},
    "database": {"help": "catalog database for lasting views of the tables"},
    "csv_folder": {"help": "folder of delivered CSV files"},
    "shapes_folder": {"help": "folder of tract shapefiles"},
    "model_dir": {"help": "where an earlier run published the model"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "resamples": {"type": int, "help": "number of bootstrap resamples"},
    "false_discovery_rate": {
        "type": float,
        "help": "accepted share of chance findings",
    },
    "max_lag": {"type": int, "help": "longest lag, in months"},
    "bins": {"type": int, "help": "number of histogram bins"},
    "length": {"type": int, "help": "number of rows in a preview"},
    "top": {"type": int, "help": "length of the ranking"},
    "min_cases": {"type": int, "help": "fewest cases with which a tract is ranked"},
    "threshold": {"type": float, "help": "residual beyond which a rate is an outlier"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "follow_seconds": {
        "type": int,
        "help": "keep running, and look for files at this interval",
    },
    "tokenizer_dir": {"help": "folder of tokenizer files; by default TOKENIZER_DIR"},
    "tokenizer": {"help": "name of a tokenizer file"},
    "end_id": {"type": int, "help": "token id that ends every document"},
    "manifest_dir": {"help": "where the Merkle manifest was published"},
    "licence_folder": {
        "help": "folder of further licence texts, each named after its licence"
    },
    "similarity": {
        "type": float,
        "help": "weighted Jaccard similarity of near duplicates",
    },
    "min_score": {
        "type": float,
        "help": "lowest score of a document that counts as toxic",
    },
    "capacity": {"type": int, "help": "most tokens in one sequence"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the lending jobs."""
    parser = argparse.ArgumentParser(
        "tractlens", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=inspect.getdoc(job)),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    spark_conf = options.pop("conf")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tractlens").setLevel(logging.INFO)
    spark = build_session(f"tractlens {job.__name__}", settings=dict(spark_conf))
    try:
        result = job(spark, **options)
        if result_dir:
            with publishing(spark, result_dir) as release:
                result = release.write(job.__name__, result)
        result.show(_SHOWN_ROWS, truncate=60)
    except TractlensError as error:
        print(f"tractlens: {error}", file=sys.stderr)
        return 1
    return 0


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        # Always require output_dir, since its default would write to the cluster's scratch space.
        required = (
            parameter.default is parameter.empty or parameter.name == "output_dir"
        )
        arg_kwargs = {"required": True} if required else {"default": parameter.default}
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(flag, **_OPTIONS[parameter.name], **arg_kwargs)
    subparser.add_argument("--result-dir", help="also publish the whole result here")
    subparser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
