"""Queries that run each operator with its production settings on a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tablewright.execution import spread
from tablewright.llm.decontamination import flag_leaks
from tablewright.llm.embeddings import group_similar_embeddings
from tablewright.llm.language import fit_language_model, identify_languages
from tablewright.llm.personal_data import find_personal_data
from tablewright.llm.pieces import load_piece_transducer, encode_pieces
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.secret_scan import BASE_RULES, scan_secrets
from tablewright.llm.simhash import simhash_groups
from tablewright.llm.texts import get_tokenizer_path
from tablewright.llm.token_counts import count_tokens, read_word_pieces
from tablewright.llm.token_shards import read_token_documents, write_token_shards
from tablewright.llm.written_formats import FORMAT_KINDS
from tablewright.sources.tables import read_table
from tablewright.storage import make_unique_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the greedy WordPiece tokens, words and unknown words in each document."""
    return count_tokens(
        _read_documents(spark, data_dir),
        read_word_pieces(get_tokenizer_path(PIECE_MODEL_FILE)),
    ).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and minimum edit distance."""
    return flag_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removal counts and a hash of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger, and return spans and counts by kind."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        make_unique_path(spark, "secret-ledger"),
    )
    return _summarise_spans(scanned, "findings", [rule.kind for rule in BASE_RULES])


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to compressed shards, then read them back and report each document's offset and checksum."""
    shard_dir = make_unique_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_documents(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        load_piece_transducer(get_tokenizer_path(PIECE_MODEL_FILE)),
    ).drop("text")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group fingerprints within Hamming distance 3."""
    groups = simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its group, and whether it is the representative."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return its spans and a count for each pattern-based kind."""
    return _summarise_spans(
        find_personal_data(_read_documents(spark, data_dir)), "spans", FORMAT_KINDS
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _summarise_spans(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a count for each base kind, a hash of the base spans, and all spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return docs.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
