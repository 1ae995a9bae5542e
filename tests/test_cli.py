from datetime import date

import pytest

from tallymill.cli import main
from tallymill.jobs.incremental import RangeTallies, TaskTallies, WordTotals
from tallymill.plans import catalog
from tallymill.sources.ordered import read_counts
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, get_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_word_count_reports_top_word_and_fails_if_output_exists(tmp_path, capsys):
    (tmp_path / "text").write_text("Lorem Lorem Lorem sit sit amet")
    command = [
        "word-count",
        f"{tmp_path}/text",
        f"{tmp_path}/out",
        "--stop-words",
        "Lorem,ipsum",
    ]
    assert main(command) == 0
    assert (
        capsys.readouterr().out == "most frequent word: sit (2)\nword-count succeeded\n"
    )
    assert main(command) == 1
    assert "already exists" in capsys.readouterr().err


def test_missing_input_reports_failure(tmp_path, capsys):
    assert main(["word-count", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1
    assert "word-count failed" in capsys.readouterr().err


def test_estimate_pi_with_equal_sized_ranges(tmp_path, capsys):
    assert main(["estimate-pi", str(tmp_path), "--even", "10", "100"]) == 0
    assert "n_inside: 787\nn_outside: 213\nestimate: 3.148\n" in capsys.readouterr().out


@pytest.fixture
def run(awkward_dir, tmp_path):
    """Provide a helper that runs a command on the edge-case tables and returns its output path."""

    def run_command(command):
        output_path = str(tmp_path / "out")
        arguments = [part.replace("DATA", awkward_dir) for part in command.split()]
        assert (
            main(
                [
                    output_path if argument == "OUT" else argument
                    for argument in arguments
                ]
            )
            == 0
        )
        return output_path

    return run_command


# Maps each query to its equivalent CLI command and the result path relative to the output directory.
STORED_RESULTS = {
    "range_estimate_job": (
        "estimate-pi OUT --ranges DATA/index_ranges.parquet",
        "*/report",
    ),
    "merge_partial_counts_job": (
        "merge-partials DATA/partial_counts.parquet OUT",
        "*/totals",
    ),
    "merge_count_exports_job": (
        "merge-exports DATA/count_exports.parquet OUT",
        "totals",
    ),
    "word_file_index": ("index-words DATA/text_lines.parquet OUT", ""),
    "tally_estimate_job": (
        "estimate-jobs DATA/task_tallies.parquet OUT",
        "*/estimates",
    ),
    "word_count": ("query word_count DATA --output OUT", ""),
}


@pytest.mark.parametrize("query", STORED_RESULTS)
def test_job_output_matches_reference_sql(spark, run, awkward_dir, query):
    command, result_subpath = STORED_RESULTS[query]
    result_df = spark.read.parquet(f"{run(command)}/{result_subpath}")
    assert_matches_sql(result_df, get_reference_sql(catalog()[query]), awkward_dir)


def test_count_corpora_writes_counts_per_corpus(spark, run, awkward_dir):
    output_path = run("count-corpora DATA/text_lines.parquet DATA/corpora.parquet OUT")
    counts_df = read_counts(spark, f"{output_path}/counts", numbered=False)
    result_df = counts_df.selectExpr("bigint(corpus_id) AS corpus_id", "word", "n")
    assert_matches_sql(
        result_df, get_reference_sql(catalog()["corpus_word_count_job"]), awkward_dir
    )


@pytest.mark.parametrize(
    "command, source, job",
    [
        ("update-words", "text_lines", WordTotals),
        ("update-tasks", "task_tallies", TaskTallies),
    ],
)
def test_weekly_job_merges_completed_weeks(
    spark, run, awkward_dir, command, source, job
):
    output_path = run(f"{command} DATA/{source}.parquet OUT --until 2026-03-09")
    reference_job = job(spark, f"{output_path}-direct")
    reference_job.load(read_table(spark, awkward_dir, source), date(2026, 3, 9))
    expected = [tuple(row) for row in reference_job.table.read().collect()]
    assert expected
    assert_rows(job(spark, output_path).table.read(), expected)


def test_tally_ranges_stops_at_max_batches_and_resumes_on_rerun(
    spark, run, awkward_dir
):
    command = "tally-ranges DATA/index_ranges.parquet OUT"
    assert (
        len(
            RangeTallies(
                spark, run(f"{command} --max-batches 1")
            ).table.applied_batches()
        )
        == 1
    )
    result_df = RangeTallies(spark, run(command)).table.read()
    assert_matches_sql(
        result_df, get_reference_sql(catalog()["range_tally_resume"]), awkward_dir
    )


def test_stream_processes_available_input_and_prints_result(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "text").write_text("kept dropped")
    arguments = [f"{tmp_path}/in", f"{tmp_path}/out", "--stop-words", "dropped"]
    assert main(["stream", "folder-words", *arguments]) == 0
    stdout = capsys.readouterr().out
    assert "kept" in stdout and "dropped" not in stdout
    assert main(["stream", "inside-share", *arguments]) == 1
