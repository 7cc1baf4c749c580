"""Command line: ``python -m tallyhouse.llm <job> <input folder> <output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = (
    jobs.exact_duplicates,
    jobs.document_languages,
    jobs.document_licenses,
    jobs.url_verdicts,
    jobs.near_duplicates,
    jobs.page_texts,
    jobs.source_mixture,
    jobs.packed_pieces,
    jobs.pseudonymized_documents,
    jobs.document_quality,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description=inspect.getdoc(main)
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet or pages.parquet"
        )
        subparser.add_argument(
            "output_dir", help="the folder to write, which must not exist yet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
