"""Tests that jobs run from the CLI and produce physical plans that scale to large inputs."""

import re

import pytest

from gaugebook import cli
from gaugebook.catalog import collect_jobs
from gaugebook.llm import jobs
from tests.llm.support import random_text
from tests.support import append_to_table, physical_plan


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write synthetic documents to enough files to use every core."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for doc_id in range(8):
        append_to_table(
            data_dir, "documents", [(doc_id, random_text(doc_id % 6, 80), "aa")]
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [jobs.document_languages, jobs.personal_data_report, jobs.byte_pair_round_trip],
)
def test_per_document_jobs_use_one_scan_one_udf_and_no_shuffle(spark, corpus_dir, job):
    plan = physical_plan(job(spark, corpus_dir))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_runs_job_and_writes_output(spark, corpus_dir, tmp_path):
    argv = [
        "exact_duplicate_groups",
        "--data-dir",
        corpus_dir,
        "--output",
        str(tmp_path / "groups"),
    ]
    args = cli.build_parser(collect_jobs(jobs)).parse_args(argv)
    args.action(spark, args)
    assert {
        row.doc_id
        for row in spark.read.parquet(args.output).where("NOT kept").collect()
    } == {0, 1}
