"""Write one of the ready-made corpus reports as a Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kilowatch.llm import queries
from kilowatch.session import build_session

_REPORTS = (
    queries.embedding_near_duplicates,
    queries.licence_report,
    queries.packing_layout,
    queries.page_texts,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.repeated_passage_report,
    queries.secret_report,
    queries.simhash_near_duplicates,
    queries.token_round_trip,
)


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[str], SparkSession] = build_session,
) -> None:
    """Run the report specified on the command line."""
    reports = {report.__name__: report for report in _REPORTS}
    parser = argparse.ArgumentParser("python -m kilowatch.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as <table>.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = reports[args.report](session_factory(args.report), args.data_dir)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
