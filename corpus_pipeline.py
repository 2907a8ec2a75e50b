"""Convert raw documents into packed training sequences in five stages."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from articlemill.llm import stages
from articlemill.runtime.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("jaccard_join", stages.keep_one_of_each),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("secret_scan", stages.blank_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run any incomplete stages and print each stage's row count and output folder."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_root", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_root", help="folder that keeps the stages; name it again to resume"
    )
    parser.add_argument(
        "--skip",
        action="append",
        default=[],
        choices=dict(STAGES),
        help="leave this stage out",
    )
    args = parser.parse_args(argv)
    selected_stages = [(name, stage) for name, stage in STAGES if name not in args.skip]
    outputs = stages.resume_stages(
        build_session(), args.data_root, selected_stages, args.output_root
    )
    for name, folder, row_count in outputs:
        print(f"{name}\t{row_count}\t{folder}")


if __name__ == "__main__":
    main()
