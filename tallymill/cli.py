"""Run the jobs, streams and queries from the command line.

Tables are Parquet paths. The exit status is 0 on success, 1 on failure and 2 for bad arguments.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallymill.jobs import estimates, folder_audit, incremental, word_counts
from tallymill.operators.ranges import consecutive_ranges
from tallymill.plans import catalog
from tallymill.sources.folders import publishing
from tallymill.streaming.estimates import JobEstimates, RunEstimates, SlidingInsideShare
from tallymill.streaming.words import (
    CorpusWordTotals,
    FirstSightings,
    FolderWordTotals,
    HourlyTopWords,
    WordStream,
)

STREAMS = {
    "folder-words": FolderWordTotals,
    "corpus-words": CorpusWordTotals,
    "hourly-top-words": HourlyTopWords,
    "new-words": FirstSightings,
    "run-estimates": RunEstimates,
    "job-estimates": JobEstimates,
    "inside-share": SlidingInsideShare,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tallymill").getOrCreate()
    try:
        args.run(spark, args)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    print(f"{args.command} succeeded")
    return 0


def audit_folder(spark: SparkSession, args: Namespace) -> None:
    """Store a report on every file of a folder of text, and tell how many files can be read."""
    with publishing(spark, args.output) as draft:
        folder_audit.audit_folder(spark, args.input).write.parquet(draft)
    statuses = spark.read.parquet(args.output).groupBy("status").count()
    for status, n_files in sorted(statuses.collect()):
        print(f"{status}: {n_files}")


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count a folder of text into sorted "word, tab, count" lines, and name the top word."""
    result = word_counts.count_folder(
        spark, args.input, args.output, args.stop_words, args.single_file
    )
    top = result.top().first()
    print(f"most frequent word: {top.word} ({top.n})" if top else "no words found")


def estimate_pi(spark: SparkSession, args: Namespace) -> None:
    """Estimate pi from the Halton points of index ranges."""
    ranges = (
        consecutive_ranges(spark, *args.even)
        if args.even
        else spark.read.parquet(args.ranges)
    )
    report = estimates.estimate_from_ranges(ranges, args.work).first()
    for name, value in report.asDict().items():
        print(f"{name}: {value}")


def count_corpora(spark: SparkSession, args: Namespace) -> None:
    """Count every corpus with its own stop words, into a folder of its own."""
    lines = spark.read.parquet(args.lines)
    corpora = spark.read.parquet(args.corpora)
    word_counts.count_corpora(lines, corpora, args.output)


def merge_partials(spark: SparkSession, args: Namespace) -> None:
    """Sum partial counts by word."""
    word_counts.merge_partial_counts(spark.read.parquet(args.partials), args.output)


def merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge the lines of earlier word-count outputs."""
    word_counts.merge_count_exports(spark.read.parquet(args.exports), args.output)


def index_words(spark: SparkSession, args: Namespace) -> None:
    """Build the index of words by file."""
    word_counts.build_word_index(spark.read.parquet(args.lines), args.output)


def estimate_jobs(spark: SparkSession, args: Namespace) -> None:
    """Reduce task reports to one estimate per job."""
    estimates.estimate_from_reports(spark.read.parquet(args.reports), args.output)


def update_words(spark: SparkSession, args: Namespace) -> None:
    """Merge the finished weeks that a table of word totals lacks."""
    incremental.WordTotals(spark, args.table).load(
        spark.read.parquet(args.lines), args.until
    )


def update_tasks(spark: SparkSession, args: Namespace) -> None:
    """Merge the finished weeks that a table of task tallies lacks."""
    incremental.TaskTallies(spark, args.table).load(
        spark.read.parquet(args.reports), args.until
    )


def tally_ranges(spark: SparkSession, args: Namespace) -> None:
    """Tally the ranges that a table of range tallies lacks."""
    ranges = spark.read.parquet(args.ranges)
    incremental.RangeTallies(spark, args.table).resume(ranges, args.max_batches)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a watched folder."""
    job_class = STREAMS[args.job]
    if args.stop_words and not issubclass(job_class, WordStream):
        raise ValueError(f"{args.job} takes no stop words")
    options = {"stop_words": args.stop_words} if args.stop_words else {}
    job = job_class(spark, args.input, args.output, **options)
    if args.interval:
        job.start(args.interval).awaitTermination()
    else:
        job.catch_up()
        job.result.read().show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallymill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        return command

    stop_words = {
        "default": "",
        "help": "words to drop, separated by commas or white space",
    }
    until = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "leave out weeks that are not over on this date (default: today)",
    }

    add(audit_folder, "input", "output")

    command = add(word_count, "input", "output")
    command.add_argument("--stop-words", **stop_words)
    command.add_argument(
        "--single-file", action="store_true", help="write one output file"
    )

    source = add(estimate_pi, "work").add_mutually_exclusive_group(required=True)
    source.add_argument("--ranges", help="a table of start_offset and range_size")
    source.add_argument(
        "--even",
        nargs=2,
        type=int,
        metavar=("COUNT", "SIZE"),
        help="consecutive equal ranges",
    )

    add(count_corpora, "lines", "corpora", "output")
    add(merge_partials, "partials", "output")
    add(merge_exports, "exports", "output")
    add(index_words, "lines", "output")
    add(estimate_jobs, "reports", "output")
    add(update_words, "lines", "table").add_argument("--until", **until)
    add(update_tasks, "reports", "table").add_argument("--until", **until)
    add(tally_ranges, "ranges", "table").add_argument(
        "--max-batches", type=int, help="stop after storing this many batches"
    )

    command = add(stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("input")
    command.add_argument("output")
    command.add_argument("--stop-words", **stop_words)
    command.add_argument(
        "--interval", help='keep running, and look this often, as in "1 minute"'
    )

    command = add(query)
    command.add_argument("name", choices=sorted(catalog()), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )
    return parser
