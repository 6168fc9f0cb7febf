"""Queries that apply the corpus operators to tables in a data directory and return compact results.

Where an operator returns long texts or token ids, its query returns their digests. Vocabulary
files are loaded from the directory specified by `TOKENIZER_DIR`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.dedup.embeddings import cluster_embeddings
from kilowatch.llm.dedup.simhash import cluster_by_simhash
from kilowatch.llm.dedup.substrings import find_repeated_passages
from kilowatch.llm.quality.classifier import fit_classifier
from kilowatch.llm.quality.rules import with_quality_labels
from kilowatch.llm.quality.statistics import with_statistics
from kilowatch.llm.scans.licences import scan_licences
from kilowatch.llm.scans.secrets import PATTERNS, with_secrets
from kilowatch.llm.tokens import bpe
from kilowatch.llm.tokens.packing import pack_by_retrieval
from kilowatch.llm.tokens.vocabularies import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    vocabulary_file,
)
from kilowatch.llm.web.extraction import extract_main_text
from kilowatch.sources.tables import repartition_if_small
from kilowatch.storage.scratch import checkpointed

_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
_MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster for each embedding."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(_read_texts(spark, data_dir))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster for each document."""
    return cluster_by_simhash(repartition_if_small(_read_texts(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the weighted quality rules."""
    return with_quality_labels(
        with_statistics(_read_texts(spark, data_dir)).drop("text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability", "objections"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    texts = repartition_if_small(_read_texts(spark, data_dir))
    return bpe.encode(
        texts, vocabulary_file(BYTE_RANKS_FILE), round_trip=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return find_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "removed_spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed chunks so that readers can verify the token ids."""
    return chunks.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "token_ids"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    texts = repartition_if_small(_read_texts(spark, data_dir))
    chunks = pack_by_retrieval(texts, vocabulary_file(WORD_TOKENIZER_FILE))
    return with_checksums(chunks).drop("token_ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of known-pattern matches."""

    def format_spans_sql(spans: str) -> str:
        span_strings_sql = (
            f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return f"array_join({span_strings_sql}, ',')"

    pattern_matches_sql = f"filter(secrets, s -> s.kind IN {tuple(PATTERNS)})"
    return with_secrets(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql(pattern_matches_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, holding out 20% of the labels from training."""
    doc_stats = checkpointed(
        with_statistics(repartition_if_small(_read_texts(spark, data_dir))).drop("text")
    )
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {_HOLDOUT_CONDITION}"
    )
    scored_docs = fit_classifier(doc_stats, train_labels).with_scores(doc_stats)
    predicted_label = (F.col("score") >= _MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", F.expr(_HOLDOUT_CONDITION).alias("held_out"), "score", predicted_label
    )
