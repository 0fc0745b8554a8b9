"""Convert raw documents to token IDs: language filtering, near-deduplication, decontamination, PII redaction, encoding.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns. All stages accept nulls in any column and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontamination import decontaminate
from tablewright.llm.language import fit_language_model, filter_by_language
from tablewright.llm.personal_data import redact_personal_data
from tablewright.llm.pieces import load_piece_transducer, encode_pieces
from tablewright.llm.queries import PIECE_MODEL_FILE
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.texts import get_tokenizer_path
from tablewright.session import start_session
from tablewright.sources.tables import read_table
from tablewright.storage import make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no letters or no likely language."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Rows with null text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, verified by decoding. Null and empty texts have no IDs."""
    return encode_pieces(
        docs, load_piece_transducer(get_tokenizer_path(PIECE_MODEL_FILE))
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to shared storage."""
    staging_dir = make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.data).write.parquet(options.output)
