"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from plaudit.cli import main
from plaudit.plans.catalogue import all_jobs
from plaudit.streaming.jobs import BY_NAME
from tests.support import assert_same_rows, run_expected_sql, write_table


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys() >= BY_NAME.keys()


def test_run_saves_result_as_parquet(spark, odd_dir, tmp_path):
    main(["run", "monthly_activity", odd_dir, "--save", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_expected_sql("monthly_activity", odd_dir),
    )


def test_run_rejects_store_option_for_job_without_storage(capsys):
    with pytest.raises(SystemExit):
        main(["run", "monthly_activity", "tables", "--store", "somewhere"])
    assert "stores nothing" in capsys.readouterr().err


def test_sql_prints_query_result(odd_dir, capsys):
    main(["sql", odd_dir, "SELECT name_key FROM users WHERE user_id = 'u2'"])
    assert "robert" in capsys.readouterr().out


def test_model_trained_on_sample_scores_tips(odd_dir, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    options = [
        "--vectors",
        f"{odd_dir}/vector_lines.parquet",
        "--epochs",
        "1",
        "--sample",
        "80",
        "15",
        "5",
    ]
    main(["train", odd_dir, model_path, *options])
    main(["score", model_path, f"{odd_dir}/tips.parquet"])
    output = capsys.readouterr().out
    assert all(
        heading in output
        for heading in ("mean_class_accuracy", "validation_loss", "probabilities")
    )


def test_follow_once_processes_available_input(odd_dir, tmp_path, capsys):
    write_table(
        tmp_path / "inbox/tips/today/part.parquet",
        "tips",
        [(None, None, None, "the dumplings")],
    )
    main(["follow", "stream_word_cloud", odd_dir, str(tmp_path), "--once"])
    assert "dumplings" in capsys.readouterr().out
