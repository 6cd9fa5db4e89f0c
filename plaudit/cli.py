"""Analytics and text-based machine learning for review platforms."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import HOME_COUNTRY, Dataset, open_dump, open_tables
from plaudit.learning.classifier import RatingModel, train_rating_classifier
from plaudit.learning.training import CONVOLUTIONAL, Settings
from plaudit.operators.sampling import TEST, TRAIN, VALIDATION
from plaudit.plans.catalogue import all_jobs
from plaudit.session import build_session
from plaudit.sources.dump import Dialect
from plaudit.sources.vectors import DIMENSIONS, read_word_vectors
from plaudit.streaming.jobs import BY_NAME as STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.store
        and "output" not in inspect.signature(all_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} stores nothing; use --save to keep its result")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    result = args.action(build_session(args.cores), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(
        dict(args.field),
        args.hash_review_ids,
        None,
        args.text_review_ids,
        args.date_format,
    )


def _open_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    if args.names:
        return open_dump(spark, args.data, args.names, _build_dialect(args))
    return open_tables(spark, args.data)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = all_jobs()[args.job]
    options = {"output": args.store, "dialect": _build_dialect(args)}
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        args.data,
        **{name: value for name, value in options.items() if name in job_params},
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _open_dataset(spark, args).sql(args.statement)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    base_settings = CONVOLUTIONAL if args.convolutional else Settings()
    settings = replace(
        base_settings,
        dimensions=args.dimensions,
        epochs=args.epochs,
        score_training=True,
    )
    vectors = (
        read_word_vectors(spark, args.vectors, args.dimensions)
        if args.vectors
        else None
    )
    sizes = dict(zip((TRAIN, VALIDATION, TEST), args.sample))
    run = train_rating_classifier(
        _open_dataset(spark, args).stored_corpus(args.country), vectors, settings, sizes
    )
    run.model.save(spark, args.model)
    print(run.summary())
    return run.history()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return RatingModel.load(spark, args.model).score(
        spark.read.parquet(args.table), args.text
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMS[args.job](open_tables(spark, args.data), args.folder)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    job.start(**trigger).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores, not where spark-submit says",
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    common.add_argument("--rows", type=int, default=20, help="rows to show")

    dialect = argparse.ArgumentParser(add_help=False)
    dialect.add_argument(
        "--field",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "FIELD"),
        help="a JSON field's other name",
    )
    dialect.add_argument(
        "--text-review-ids",
        action="store_true",
        help="for JSON reviews whose id is a string",
    )
    dialect.add_argument(
        "--hash-review-ids", action="store_true", help="for JSON reviews without any id"
    )
    dialect.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a format of JSON dates, like dd.MM.yyyy",
    )

    source = argparse.ArgumentParser(add_help=False, parents=[dialect])
    source.add_argument(
        "data", help="a folder of Parquet tables or, with --names, of JSON-lines files"
    )
    source.add_argument(
        "--names",
        metavar="FOLDER",
        help="the birth-name files that go with JSON-lines files",
    )

    parser = argparse.ArgumentParser(prog="plaudit", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[common, dialect], help="run a job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("data")
    run.add_argument(
        "--store",
        metavar="FOLDER",
        help="where the job keeps its tables, model or checkpoint",
    )
    run.set_defaults(action=_run_job)

    sql = commands.add_parser(
        "sql", parents=[common, source], help="query the enriched views"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_run_sql)

    train = commands.add_parser(
        "train",
        parents=[common, source],
        help="train, test and save a rating classifier",
    )
    train.add_argument("model", help="a new folder for the model")
    train.add_argument(
        "--vectors",
        metavar="PATH",
        help="pretrained word vectors; learned from the reviews if absent",
    )
    train.add_argument("--dimensions", type=int, default=DIMENSIONS)
    train.add_argument("--country", default=HOME_COUNTRY)
    train.add_argument("--epochs", type=int, default=Settings.epochs)
    train.add_argument(
        "--convolutional",
        action="store_true",
        help="use word order and tune the vectors",
    )
    train.add_argument(
        "--sample",
        type=int,
        nargs=3,
        default=(),
        metavar=("TRAIN", "VALIDATION", "TEST"),
    )
    train.set_defaults(action=_train)

    score = commands.add_parser(
        "score",
        parents=[common],
        help="predict stars for any Parquet table with a text",
    )
    score.add_argument("model")
    score.add_argument("table")
    score.add_argument("--text", default="text", metavar="COLUMN")
    score.set_defaults(action=_score)

    follow = commands.add_parser(
        "follow", parents=[common], help="start or resume a streaming job"
    )
    follow.add_argument("job", choices=STREAMS, metavar="job")
    follow.add_argument("data", help="the folder of tables that do not stream")
    follow.add_argument("folder", help="the job's own folder, with its inbox")
    follow.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    follow.add_argument(
        "--once",
        action="store_true",
        help="stop after the files that have already arrived",
    )
    follow.set_defaults(action=_run_stream)
    return parser
