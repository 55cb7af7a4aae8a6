"""Command-line interface: `python -m gaintree COMMAND ...`, or `spark-submit gaintree/__main__.py COMMAND ...`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaintree.errors import GainTreeError
from gaintree.model import Tree
from gaintree.operators.metrics import classification_report
from gaintree.operators.points import training_set, usual_width, validate_points
from gaintree.operators.result_files import (
    classify_text_files,
    find_mismatches,
    pair_result_files,
)
from gaintree.operators.rollout import store_predictions
from gaintree.plans import (
    evaluation,
    inspection,
    preparation,
    scoring,
    selection,
    splits,
    statistics,
    streams,
    text,
    training,
)
from gaintree.session import build_session
from gaintree.sources import tsv
from gaintree.sources.folders import store, new_staging_path
from gaintree.sources.trees import load_tree, read_tree_json, save_tree, write_tree_json
from gaintree.training.columns import ColumnEncoding, ColumnTree
from gaintree.training.growth import DEFAULT_DEPTH, grow_node_table
from gaintree.training.selection import train_score_report

_PLAN_MODULES = (
    text,
    preparation,
    statistics,
    splits,
    training,
    selection,
    scoring,
    inspection,
    evaluation,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the predefined jobs, keyed by name."""
    return {
        name: job
        for module in _PLAN_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _log_quarantined(quarantine_df: DataFrame, description: str, path: str) -> None:
    n_rows = quarantine_df.count()
    print(
        f"gaintree: set aside {n_rows:,} {description}"
        + f"; see {path}" * bool(n_rows),
        file=sys.stderr,
    )


def _print_report(report_df: DataFrame) -> None:
    print(json.dumps(report_df.first().asDict(), indent=2))


def _load_text_points(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    width = tsv.usual_width(spark, args.input) if args.width is None else args.width
    validation_path = args.checked or new_staging_path(spark, "text")
    loaded = tsv.load_labeled_tsv(
        spark, args.input, f"{validation_path}/lines", width, args.strict
    )
    path = f"{validation_path}/quarantine"
    _log_quarantined(
        store(loaded.quarantine, path),
        f"lines unfit for training on {width} features",
        path,
    )
    return loaded.points


def _filter_usable_points(points: DataFrame, args: argparse.Namespace) -> DataFrame:
    width = usual_width(points) if args.width is None else args.width
    validation_path = args.checked or new_staging_path(
        points.sparkSession, "validation"
    )
    validation = validate_points(points, width, validation_path, args.strict)
    _log_quarantined(
        validation.quarantine,
        f"rows unfit for training on {width} features",
        validation_path,
    )
    return validation.usable


def _load_stored_tree(spark: SparkSession, args: argparse.Namespace) -> Tree:
    return load_tree(spark.read.parquet(args.nodes), args.name)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a folder of labeled text, score the same lines and print the report."""
    _print_report(train_score_report(_load_text_points(spark, args), args.max_depth))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a Parquet table or labeled text, train a tree and save it as a node table."""

    def fit(points: DataFrame) -> DataFrame:
        return grow_node_table(points, args.max_depth, args.exclude, args.tolerance)

    if args.features:
        encoding = ColumnEncoding(spark.read.parquet(args.input), args.features)
        encoding.save(
            fit(_filter_usable_points(encoding.points(args.target, args.weight), args)),
            args.name,
            args.nodes,
        )
        return
    if args.text:
        points = _load_text_points(spark, args)
    else:
        input_df = spark.read.parquet(args.input)
        weight_col = args.weight or ("weight" if "weight" in input_df.columns else None)
        points = _filter_usable_points(
            training_set(input_df, "features", args.target, weight_col), args
        )
    store(fit(points).select(lit(args.name).alias("tree_name"), "*"), args.nodes)


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify labeled text, a table with the tree's columns, or a table of requests, with a stored tree."""
    if args.text:
        result = classify_text_files(
            spark, _load_stored_tree(spark, args), args.input, args.output
        )
        _log_quarantined(
            result.quarantine, "lines that do not parse", f"{args.output}/quarantine"
        )
        return
    input_df = spark.read.parquet(args.input)
    nodes_df = spark.read.parquet(args.nodes)
    if not (args.features or args.key) and {"request_id", "features"} <= set(
        input_df.columns
    ):
        store_predictions(input_df, nodes_df, args.name, args.output)
    else:
        model = ColumnTree.load(nodes_df, args.name, args.features)
        store(model.classify(input_df, args.key or input_df.columns), args.output)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pair a folder of result files with a folder of labeled text by position, and print the report."""
    output = args.output or new_staging_path(spark, "evaluation")
    pairs_df, quarantine_df = pair_result_files(
        spark, args.text, args.results, f"{output}/quarantine"
    )
    _log_quarantined(quarantine_df, "lines that do not parse", f"{output}/quarantine")
    mismatches_df = store(find_mismatches(pairs_df), f"{output}/findings")
    invalid_pairs_df = mismatches_df.filter(~col("finding").startswith("false_"))
    _log_quarantined(
        invalid_pairs_df,
        "pairs that lack a side or are not 0 or 1",
        f"{output}/findings",
    )
    _print_report(classification_report(pairs_df))


def _export_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stored tree as a nested JSON document, or write that to a folder."""
    tree = _load_stored_tree(spark, args)
    if args.output:
        write_tree_json(spark, tree, args.output)
    else:
        print(tree.to_json())


def _import_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the tree of a nested JSON document as a node table."""
    save_tree(spark, read_tree_json(spark, args.document), args.name, args.nodes)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of the standard tables."""
    job = get_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise GainTreeError(
            f"{args.job} writes nothing itself; use --result to keep what it returns"
        )
    result_df = job(
        spark, args.tables, **({"output": args.output} if args.output else {})
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaintree", description="Exact entropy decision trees on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of training"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    fit_options = argparse.ArgumentParser(add_help=False)
    fit_options.add_argument("input", help="the training data")
    fit_options.add_argument(
        "--width", type=int, help="features per point (default: the most common number)"
    )
    fit_options.add_argument(
        "--max-depth", type=int, default=DEFAULT_DEPTH, help="the most splits on a path"
    )
    fit_options.add_argument(
        "--checked", help="a new folder for the usable and the quarantined rows"
    )
    fit_options.add_argument(
        "--strict", action="store_true", help="fail if any row is unusable"
    )

    model_options = argparse.ArgumentParser(add_help=False)
    model_options.add_argument(
        "--nodes", required=True, help="the folder of the node table"
    )
    model_options.add_argument(
        "--name",
        default=training.TRAINED_TREE,
        help="the tree's name in the node table",
    )

    add_command("report", _report, fit_options)

    train = add_command("train", _train, fit_options, model_options)
    group = train.add_mutually_exclusive_group()
    group.add_argument(
        "--text", action="store_true", help="the input is labeled text, not Parquet"
    )
    group.add_argument(
        "--features",
        nargs="+",
        help="number, time or text columns (default: the array 'features')",
    )
    train.add_argument("--target", default="target", help="the target column")
    train.add_argument("--weight", help="the weight column")
    train.add_argument(
        "--exclude",
        type=int,
        nargs="+",
        default=[],
        help="feature indexes to leave out",
    )
    train.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="bits of gain that a split may give away",
    )

    classify = add_command("classify", _classify, model_options)
    classify.add_argument("input", help="the rows to classify")
    classify.add_argument(
        "output",
        help="a new folder; for requests (request_id, features), the table to upsert into",
    )
    group = classify.add_mutually_exclusive_group()
    group.add_argument(
        "--text",
        action="store_true",
        help="the input is labeled text; write a result file per file",
    )
    group.add_argument(
        "--features",
        nargs="+",
        help="the feature columns, in order (default: those saved in training)",
    )
    classify.add_argument(
        "--key",
        nargs="+",
        help="the columns to write beside each prediction (default: all)",
    )

    evaluate = add_command("evaluate", _evaluate)
    evaluate.add_argument("text", help="the folder of labeled text")
    evaluate.add_argument(
        "results", help="the folder of result files with the same names"
    )
    evaluate.add_argument(
        "--output",
        help="a new folder for the quarantine and for every pair that is not right",
    )

    add_command("export-json", _export_json, model_options).add_argument(
        "--output", help="a new folder for the document"
    )
    add_command("import-json", _import_json, model_options).add_argument(
        "document", help="the JSON file"
    )

    run = add_command("run", _run)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in get_jobs().items()
    )
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument("tables", help="the folder of the standard tables")
    run.add_argument("--output", help="the folder for what the job itself writes")
    run.add_argument(
        "--result", help="a new folder for the result, instead of showing it"
    )
    run.add_argument(
        "--show", type=int, default=40, help="how many rows of the result to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("gaintree").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (GainTreeError, AnalysisException) as error:
        print(f"gaintree: {error}", file=sys.stderr)
        return 1
    return 0
