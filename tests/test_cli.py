"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from bibliolake.__main__ import job_names, main
from bibliolake.session import work_path


def test_cli_writes_job_result(spark, small_dir):
    assert "top_authors" in job_names() and "count_articles" in job_names()
    out = work_path(spark, "cli")
    assert main(["count_articles", small_dir, "--out", out, "--local", "2"]) == 0
    assert spark.read.parquet(out).first().n_articles == spark.read.parquet(f"{small_dir}/articles.parquet").count()


def test_cli_passes_job_parameters(spark, small_dir):
    out = work_path(spark, "cli-k")
    assert main(["top_k_authors", small_dir, "--out", out, "--arg", "k=3", "--local", "2"]) == 0
    assert max(r["rank"] for r in spark.read.parquet(out).collect()) <= 3


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in job_names())
    assert "Every author tied for the most mentions" in out
