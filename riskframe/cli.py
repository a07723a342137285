"""Clean loan data, and train, compare and apply default-risk models."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.classification import DEFAULT_THRESHOLD
from riskframe.operators.profile import profile_columns
from riskframe.plans.cleaning import clean_in_place
from riskframe.plans.comparison import compare_from_csv, compare_stored
from riskframe.plans.damage import USUAL_DAMAGE, Damage, corrupt, corrupt_table
from riskframe.plans.explaining import Explainer
from riskframe.plans.intake import clean_csv, load_cleaned_csv, read_with_own_header
from riskframe.plans.merging import merge_submissions, store_cleaned, load_fill_values
from riskframe.plans.publishing import publish_weekly
from riskframe.plans.scoring import Scorer, score_batch
from riskframe.plans.training import DEFAULT_LEARNERS
from riskframe.queries.catalog import all_queries
from riskframe.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from riskframe.session import build_session
from riskframe.sources.csv import write_csv
from riskframe.sources.tables import stream_parquet
from riskframe.sources.warehouse import Warehouse
from riskframe.streaming import intake, monitors

MAX_DISPLAY_ROWS = 50


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    is_csv = args.input.rstrip("/").endswith(".csv")
    return (
        read_with_own_header(spark, args.input)
        if is_csv
        else spark.read.parquet(args.input)
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean raw CSV, load it into a table, tune four models and report the results."""
    csv_options = {"strict": args.strict, "infer_schema": args.infer_schema}
    return compare_from_csv(
        _get_warehouse(spark, args), args.input, args.table, **csv_options
    ).report()


def _clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV files and write the output next to the input."""
    print(clean_csv(spark, args.input, args.output, args.strict, args.infer_schema))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a table with cleaned CSV data."""
    return profile_columns(
        load_cleaned_csv(
            _get_warehouse(spark, args), args.input, args.table, args.infer_schema
        )
    )


def _store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the unmodified rows of a file or folder."""
    _get_warehouse(spark, args).replace(args.table, _read_input(spark, args))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw loans and save them to a table along with their fill values."""
    store_cleaned(_get_warehouse(spark, args), args.table, _read_input(spark, args))


def _clean_in_place(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a raw table with its cleaned rows."""
    clean_in_place(_get_warehouse(spark, args), args.table)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new submissions into a table created by the clean command."""
    merged_df = merge_submissions(
        _get_warehouse(spark, args), args.table, _read_input(spark, args)
    )
    return merged_df.groupBy("merge_action").count()


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a table with cleaned loans, then append a cleaned Parquet feed in weekly batches."""
    return publish_weekly(
        _get_warehouse(spark, args),
        args.table,
        _read_input(spark, args),
        spark.read.parquet(args.feed),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left in a table by repeated appends."""
    _get_warehouse(spark, args).compact(args.table)


def _corrupt(spark: SparkSession, args: Namespace) -> None:
    """Write a corrupted copy of clean loans as CSV."""
    corruption_config = Damage(
        args.noise_scale, args.null_rate, args.typo_rate, args.seed
    )
    df = _read_input(spark, args)
    write_csv(
        (
            corrupt_table(df, corruption_config)
            if args.any_table
            else corrupt(df, corruption_config)
        ),
        args.output,
        [args.input],
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune and compare the four model families on a cleaned table."""
    return compare_stored(_get_warehouse(spark, args), args.table).summary()


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Train one model on raw loans and save it with its fill values and category encodings."""
    Scorer.fit(_read_input(spark, args), DEFAULT_LEARNERS[args.model]).save(
        _get_warehouse(spark, args), args.scorer
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score new submissions with a saved model and write the results to a table."""
    score_batch(
        _get_warehouse(spark, args),
        args.scorer,
        _read_input(spark, args),
        args.table,
        args.threshold,
    )


def _fit_explainer(spark: SparkSession, args: Namespace) -> None:
    """Train the logistic and boosted models on raw loans and save them with a baseline loan for comparison."""
    Explainer.fit(_read_input(spark, args)).save(
        _get_warehouse(spark, args), args.explainer
    )


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write score explanations for new submissions to a table."""
    warehouse = _get_warehouse(spark, args)
    warehouse.replace(
        args.table,
        Explainer.load(warehouse, args.explainer).explain(_read_input(spark, args)),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    warehouse = _get_warehouse(spark, args)
    sink_args = (warehouse, args.table, args.interval)
    if args.job == "ingest":
        intake.ingest_csv(args.input, *sink_args).awaitTermination()
        return
    stream_df = stream_parquet(
        spark, args.input, SCORE_LOG_SCHEMA if args.job == "models" else FEED_SCHEMA
    )
    jobs = {
        "clean": lambda: intake.clean_feed(
            stream_df, load_fill_values(warehouse, args.history), *sink_args
        ),
        "score": lambda: intake.score_feed(stream_df, args.scorer, *sink_args),
        "first-submissions": lambda: intake.track_first_submissions(
            stream_df, *sink_args
        ),
        "quality": lambda: monitors.monitor_quality(stream_df, *sink_args),
        "fill-values": lambda: monitors.track_fill_values(stream_df, *sink_args),
        "models": lambda: monitors.monitor_models(stream_df, *sink_args),
    }
    jobs[args.job]().awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query on a data folder; show the first rows or write the full result as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


_OPTIONS = {
    "input": {"help": "file or folder to read"},
    "table": {"help": "name of the table in the warehouse"},
    "feed": {"help": "Parquet file or folder of new submissions"},
    "output": {"help": "folder to write"},
    "job": {
        "choices": [
            "ingest",
            "clean",
            "score",
            "first-submissions",
            "quality",
            "fill-values",
            "models",
        ]
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those that the list command prints",
    },
    "data_dir": {"help": "folder with the Parquet tables"},
    "--warehouse": {
        "required": True,
        "help": "folder that holds the tables, models and reports",
    },
    "--database": {
        "help": "catalog database in which the tables appear as lasting views"
    },
    "--output": {"help": "folder to write"},
    "--strict": {
        "action": "store_true",
        "help": "fail on an unsound record instead of setting it aside",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "name the columns by the header and infer their types",
    },
    "--any-table": {
        "action": "store_true",
        "help": "need no key, and blank cells of unknown columns too",
    },
    "--explainer": {
        "default": "explainer",
        "help": "name of the saved models in the warehouse",
    },
    "--model": {"choices": DEFAULT_LEARNERS, "default": "boosted_trees"},
    "--scorer": {
        "default": "scorer",
        "help": "name of the saved model in the warehouse",
    },
    "--history": {
        "default": "loans",
        "help": "table made by the clean command, whose fill values are used",
    },
    "--interval": {
        "help": "time between micro-batches, such as '1 minute'; without it, stop once caught up"
    },
    "--threshold": {"type": float, "default": DEFAULT_THRESHOLD},
    "--noise-scale": {"type": float, "default": USUAL_DAMAGE.noise_scale},
    "--null-rate": {"type": float, "default": USUAL_DAMAGE.null_rate},
    "--typo-rate": {"type": float, "default": USUAL_DAMAGE.typo_rate},
    "--seed": {"type": int, "default": USUAL_DAMAGE.seed},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_COMMANDS = {
    "run": (_run, "input", "table", *_WAREHOUSE_OPTIONS, "--strict", "--infer-schema"),
    "clean-csv": (_clean_csv, "input", "--output", "--strict", "--infer-schema"),
    "load": (_load, "input", "table", *_WAREHOUSE_OPTIONS, "--infer-schema"),
    "store": (_store, "input", "table", *_WAREHOUSE_OPTIONS),
    "clean": (_clean, "input", "table", *_WAREHOUSE_OPTIONS),
    "clean-in-place": (_clean_in_place, "table", *_WAREHOUSE_OPTIONS),
    "merge": (_merge, "input", "table", *_WAREHOUSE_OPTIONS),
    "publish": (_publish, "input", "feed", "table", *_WAREHOUSE_OPTIONS),
    "compact": (_compact, "table", *_WAREHOUSE_OPTIONS),
    "corrupt": (
        _corrupt,
        "input",
        "output",
        "--any-table",
        "--noise-scale",
        "--null-rate",
        "--typo-rate",
        "--seed",
    ),
    "compare": (_compare, "table", *_WAREHOUSE_OPTIONS),
    "fit": (_fit, "input", *_WAREHOUSE_OPTIONS, "--model", "--scorer"),
    "score": (_score, "input", "table", *_WAREHOUSE_OPTIONS, "--scorer", "--threshold"),
    "fit-explainer": (_fit_explainer, "input", *_WAREHOUSE_OPTIONS, "--explainer"),
    "explain": (_explain, "input", "table", *_WAREHOUSE_OPTIONS, "--explainer"),
    "stream": (
        _stream,
        "job",
        "input",
        "table",
        *_WAREHOUSE_OPTIONS,
        "--interval",
        "--history",
        "--scorer",
    ),
    "query": (_query, "name", "data_dir", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print the ready-made queries.")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(f"riskframe {args.command}"), args)
    except (OSError, ValueError, ArithmeticError, MemoryError) as error:
        print(f"riskframe: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
