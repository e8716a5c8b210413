"""Command-line entry point for the corpus jobs: ``python -m gaugebook.llm``."""

from gaugebook import cli
from gaugebook.catalog import collect_jobs
from gaugebook.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=collect_jobs(jobs))
