"""Command-line interface, run with ``python -m prepwright JOB ...`` or ``spark-submit``.

Each job is a library function. Its signature defines the CLI arguments, and its docstring
provides the help text.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from prepwright import plans, report
from prepwright.plans.cars import etl, inspection, landing, listings
from prepwright.plans.census import enrichment, income, reading
from prepwright.plans.credit import default_risk, profiles, tables
from prepwright.plans.evaluation import winners
from prepwright.plans.heart import cleaning, features, scoring, selection
from prepwright.plans.heart.flow import run_branching_flow
from prepwright.plans.text import counting
from prepwright.plans.toy import flow as toy
from prepwright.session import build_session
from prepwright.sinks.exports import export_parquet, require_writable
from prepwright.sources.files import require_disjoint_paths, require_input
from prepwright.streaming import ingest, monitors, serving
from prepwright.streaming.feeds import Feed
from prepwright.workspace import freeing_working_files


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan and streaming ``queries`` modules, keyed by name."""
    packages = [
        f"plans.{m.name}" for m in pkgutil.iter_modules(plans.__path__) if m.ispkg
    ]
    modules = [
        importlib.import_module(f"prepwright.{pkg}.queries")
        for pkg in [*packages, "streaming"]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Run a named query on a directory of Parquet tables and write the result as Parquet."""
    queries = discover_queries()
    if query not in queries:
        raise SystemExit(
            f"No query is named {query}. Choose from: {', '.join(queries)}"
        )
    require_input(spark, data_dir)
    require_disjoint_paths(spark, output, data_dir)
    require_writable(spark, output, overwrite)
    return export_parquet(queries[query](spark, data_dir), output, overwrite)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "csv-preview": inspection.preview_csv_file,
    "csv-load": landing.load_csv_table,
    "landing-mirror": landing.mirror_prefix,
    "cars-inspect": inspection.inspect_landing,
    "cars-extract": etl.load_raw_table,
    "cars-etl": etl.run_etl,
    "cars-merge": listings.merge_new_listings,
    "census-read": reading.read_typed,
    "census-export": enrichment.enrich_and_export,
    "census-income": income.train_income_model,
    "census-score": income.score_people,
    "credit-load": tables.load_initial_table,
    "credit-clean": tables.build_final_table,
    "credit-profile": profiles.update_running_profile,
    "credit-logistic": default_risk.train_logistic,
    "credit-boosted-trees": default_risk.train_boosted_trees,
    "credit-score": default_risk.score_applications,
    "heart-clean": cleaning.clean_exports,
    "heart-features": features.build_feature_stages,
    "heart-train": scoring.train_and_save,
    "heart-select-by-accuracy": selection.select_by_cv_accuracy,
    "heart-select-by-auc": selection.select_by_test_auc,
    "heart-kernel-svm": selection.tune_kernel_svm,
    "heart-select-kernel": selection.select_svm_kernel,
    "heart-grow-trees": selection.grow_tree_models,
    "heart-flow": run_branching_flow,
    "heart-score": scoring.score_exams,
    "best-models": winners.store_best_models,
    "toy-generate": toy.generate_samples,
    "toy-features": toy.build_feature_stages,
    "toy-train": toy.train_models,
    "word-count": counting.save_word_counts,
    "stream-accuracy": monitors.track_accuracy,
    "stream-car-files": ingest.ingest_car_files,
    "stream-car-listings": ingest.keep_earliest_listings,
    "stream-census": ingest.ingest_census,
    "stream-credit-fill": serving.fill_applications,
    "stream-credit-missing": monitors.track_missing_values,
    "stream-toy-scores": serving.score_samples,
    "stream-word-count": monitors.track_word_counts,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="prepwright", description="Run one Spark job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add CLI arguments for parameters with supported types; the others keep their defaults."""
    for name, parameter in inspect.signature(function).parameters.items():
        annotation = parameter.annotation
        option = f"--{name.replace('_', '-')}"
        arg_type = int if annotation is int else str
        if annotation is Feed:
            _add_arguments(parser, Feed)
        elif annotation is bool:
            parser.add_argument(option, action="store_true")
        elif annotation in (str, int) and parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif annotation in (str, int, str | None):
            parser.add_argument(option, type=arg_type, default=parameter.default)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with a message on missing input or existing output."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    if "feed" in inspect.signature(JOBS[job_name]).parameters:
        args["feed"] = Feed(*map(args.pop, inspect.signature(Feed).parameters))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    report.LOG.setLevel(logging.INFO)
    spark = build_session(f"prepwright {job_name}")
    try:
        with freeing_working_files(spark):
            JOBS[job_name](spark, **args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
