"""Five-stage pipeline that turns raw documents into packed training sequences.

Run as `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. Each stage reads the full output of
the previous stage, and its result is written to shared storage before the next stage starts.

The stages read only `doc_id` and `text`. All but the last pass other columns through, regardless
of their names, and sort null IDs last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.dedup.simhash import drop_near_duplicates
from kilowatch.llm.dedup.substrings import remove_repeated_passages
from kilowatch.llm.quality.rules import drop_low_quality
from kilowatch.llm.queries import read_table, with_checksums
from kilowatch.llm.scans.secrets import redact_secrets
from kilowatch.llm.tokens.packing import pack_by_retrieval
from kilowatch.llm.tokens.vocabularies import WORD_TOKENIZER_FILE, vocabulary_file
from kilowatch.session import build_session
from kilowatch.storage.scratch import new_folder


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty ones.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Null and empty texts form a single cluster. Exact duplicate rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and drop documents that become empty as a result.

    Null and empty texts are unchanged. Duplicate rows do not count as earlier occurrences of
    each other.
    """
    return _update_char_count(remove_repeated_passages(docs, drop_emptied=True))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and null text stays null."""
    return _update_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning training sequence segments with their token IDs.

    Every row is packed. Null or empty text yields only the end-of-document token.
    """
    return with_checksums(pack_by_retrieval(docs, vocabulary_file(WORD_TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input returns an empty DataFrame."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
