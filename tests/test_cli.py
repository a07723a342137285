import pytest

from riskframe.cli import main
from riskframe.queries.catalog import all_queries
from riskframe.queries.sql import load_statement
from tests.awkward import HEADER, csv_line
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def run(warehouse):
    """Return a helper that runs a CLI command against the test warehouse and asserts that it succeeds."""

    def run_command(*args):
        assert main([*args, "--warehouse", str(warehouse.root)]) == 0

    return run_command


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_query_prints_results_or_writes_parquet(spark, small_dir, tmp_path, capsys):
    assert main(["query", "cleaning_funnel", small_dir]) == 0
    assert "deduplicated" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "cleaning_funnel",
                small_dir,
                "--output",
                str(tmp_path / "funnel"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 4


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["clean-csv", str(tmp_path / "absent.csv")]) == 1
    assert "there is no CSV input" in capsys.readouterr().err


def test_csv_is_cleaned_and_loaded(run, warehouse, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "\n".join([HEADER, csv_line(), csv_line(id="2")])
    )
    assert main(["clean-csv", str(tmp_path / "loans.csv"), "--strict"]) == 0
    run("load", str(tmp_path / "loans_cleaned.csv"), "loans")
    assert warehouse.read("loans").count() == 1


def test_stored_table_is_cleaned_in_place(run, warehouse, small_dir):
    run("store", f"{small_dir}/loan_applications.parquet", "loans")
    run("clean-in-place", "loans")
    assert_same_rows(
        warehouse.read("loans"),
        run_sql(small_dir, load_statement("preview_in_place_cleaning")),
    )


def test_merge_and_stream_use_stored_fill_values(run, warehouse, awkward_dir):
    run("clean", f"{awkward_dir}/loan_applications.parquet", "loans")
    run("merge", f"{awkward_dir}/loan_feed.parquet", "loans")
    run("stream", "clean", f"{awkward_dir}/loan_feed.parquet", "submissions")
    assert warehouse.read("loans").count() == len(
        run_sql(awkward_dir, load_statement("merge_feed_into_loans"))
    )
    assert_same_rows(
        warehouse.read("submissions"),
        run_sql(awkward_dir, load_statement("stream_clean_loans")),
    )


def test_score_uses_saved_model_and_given_threshold(run, warehouse, small_dir):
    run("fit", f"{small_dir}/loan_applications.parquet", "--model", "random_forest")
    run("score", f"{small_dir}/loan_feed.parquet", "scores", "--threshold", "0.1")
    decisions = {
        (row.score > 0.1, row.prediction) for row in warehouse.read("scores").collect()
    }
    assert decisions == {(False, 0), (True, 1)}


def test_published_table_is_compacted(run, warehouse, awkward_dir):
    run(
        "publish",
        f"{awkward_dir}/loan_applications.parquet",
        f"{awkward_dir}/loan_feed.parquet",
        "loans",
    )
    run("compact", "loans")
    assert len(warehouse.read("loans").inputFiles()) == 1
    load_stats = run_sql(awkward_dir, load_statement("publish_loan_table"))
    assert warehouse.read("loans").count() == max(load_stats["n_rows"].to_pylist())
