"""Command-line interface. Run ``python -m wattloom`` or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from wattloom import plans, streaming
from wattloom.plans.forecasts import train_from_export
from wattloom.plans.stages import STAGES, feature_table_from_folders, run_all_stages
from wattloom.plans.supervised import supervised_rows_from_files
from wattloom.session import get_or_create_session
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.store import StoredTable, VersionedFolder

# Commands whose input is not a directory of input tables.
_FILE_INPUT_JOBS = {
    "folders": feature_table_from_folders,
    "csv": supervised_rows_from_files,
    "train": train_from_export,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                required_params = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if required_params == ["spark", "data_dir"] and not name.startswith(
                    "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder with the input tables or files"
    )
    common.add_argument(
        "--output",
        required=True,
        help="folder for stored tables, reports and quarantine",
    )
    common.add_argument(
        "--settings",
        type=Settings.from_toml,
        default=DEFAULTS,
        metavar="TOML",
        help="study settings",
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad rows instead of quarantining them",
    )

    parser = argparse.ArgumentParser(
        prog="wattloom", description="Prepare and forecast electricity market data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")
    stages_parser = subparsers.add_parser(
        "stages", parents=[common], help="run or resume the preparation stages"
    )
    stages_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        metavar="STAGE",
        help=", ".join(STAGES),
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job and store its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--features",
        nargs="+",
        metavar="FEATURE",
        help="use these features instead of the job's own",
    )
    for command, job in _FILE_INPUT_JOBS.items():
        subparsers.add_parser(
            command, parents=[common], help=inspect.getdoc(job).splitlines()[0]
        )
    obsolete_parser = subparsers.add_parser(
        "obsolete",
        help="list the folders of stored tables that no reader needs any more",
    )
    obsolete_parser.add_argument(
        "tables", nargs="+", metavar="TABLE", help="a stored table's folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "obsolete":
        for table in args.tables:
            print(*VersionedFolder(get_or_create_session(), table).obsolete(), sep="\n")
        return

    job = (
        discover_jobs()[args.job]
        if args.command == "run"
        else _FILE_INPUT_JOBS.get(args.command, run_all_stages)
    )
    job_params = inspect.signature(job).parameters
    options = {"out_dir": args.output, **vars(args)}
    for option in ("strict", "features"):
        if options.get(option) and option not in job_params:
            parser.error(f"{job.__name__} does not take --{option}")
    spark = get_or_create_session()
    result = job(
        spark,
        args.input,
        **{name: value for name, value in options.items() if name in job_params},
    )
    table = StoredTable(spark, f"{args.output}/results/{job.__name__}")
    print(f"{table.replace(result).count()} rows in {table.latest().path}")


if __name__ == "__main__":
    main()
