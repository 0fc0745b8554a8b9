"""Jobs that run the corpus operators on Parquet tables: ``python -m tablewright.llm <job> --option value ...``."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tablewright.llm.decontamination import LeakSearchConfig, decontaminate
from tablewright.llm.embeddings import CellIndexConfig, group_similar_embeddings
from tablewright.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tablewright.llm.personal_data import find_personal_data, redact_personal_data
from tablewright.llm.pieces import load_piece_transducer, decode_pieces, encode_pieces
from tablewright.llm.repeats import ShardSizes, remove_repeats
from tablewright.llm.secret_scan import scan_secrets
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.token_counts import count_tokens, read_word_pieces
from tablewright.llm.token_shards import read_token_documents, write_token_shards
from tablewright.plans.outcome import JobResult


def token_counts(spark: SparkSession, source: str, vocabulary: str) -> JobResult:
    """Count the WordPiece tokens in each document using a vocabulary file."""
    return JobResult(
        count_tokens(spark.read.parquet(source), read_word_pieces(vocabulary)).drop(
            "text"
        )
    )


def without_leaks(
    spark: SparkSession,
    source: str,
    benchmark: str,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> JobResult:
    """Drop the documents that contain a benchmark item."""
    return JobResult(
        decontaminate(spark.read.parquet(source), spark.read.parquet(benchmark), search)
    )


def languages(
    spark: SparkSession,
    source: str,
    labelled: str,
    training: TrainingConfig = TrainingConfig(),
) -> JobResult:
    """Train a language classifier on labelled documents and predict the language of each source document."""
    model = fit_language_model(spark.read.parquet(labelled), training)
    report = {
        "languages": model.languages,
        "features": len(model.weights) - 1,
        "temperature": model.temperature,
    }
    return JobResult(identify_languages(spark.read.parquet(source), model), report)


def without_repeats(
    spark: SparkSession,
    source: str,
    min_bytes: int = 50,
    sizes: ShardSizes = ShardSizes(),
) -> JobResult:
    """Remove the passages from each document that already appear in an earlier document."""
    return JobResult(remove_repeats(spark.read.parquet(source), min_bytes, sizes))


def secrets(
    spark: SparkSession, source: str, ledger: str, keys: Sequence[str] = ("doc_id",)
) -> JobResult:
    """List the secrets in each document version, scanning only content not yet recorded in the ledger."""
    return JobResult(scan_secrets(spark.read.parquet(source), ledger, keys))


def token_shards(
    spark: SparkSession, source: str, store: str, tokenizer: str, end_id: int
) -> JobResult:
    """Write the token ids of all documents to a new store of compressed shards."""
    write_token_shards(spark.read.parquet(source), store, tokenizer, end_id)
    return JobResult(read_token_documents(spark, store).drop("ids"))


def sentence_pieces(
    spark: SparkSession, source: str, model: str, decode: bool = False
) -> JobResult:
    """Encode texts with a SentencePiece model, or decode token ids back to text."""
    return JobResult(
        (decode_pieces if decode else encode_pieces)(
            spark.read.parquet(source), load_piece_transducer(model)
        )
    )


def without_near_copies(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> JobResult:
    """Deduplicate documents by SimHash fingerprint, keeping one from each group of near-duplicates."""
    return JobResult(
        drop_near_duplicates(spark.read.parquet(source), shingle_words, max_distance)
    )


def near_vectors(
    spark: SparkSession,
    source: str,
    threshold: float = 0.9,
    index: CellIndexConfig = CellIndexConfig(),
) -> JobResult:
    """Group embeddings by cosine similarity and select one representative per group."""
    return JobResult(
        group_similar_embeddings(spark.read.parquet(source), threshold, index)
    )


def personal_data(spark: SparkSession, source: str, redact: bool = True) -> JobResult:
    """Replace personal data (PII) with placeholders, or only list its spans if ``redact`` is false."""
    return JobResult(
        (redact_personal_data if redact else find_personal_data)(
            spark.read.parquet(source)
        )
    )


JOBS: dict[str, Callable[..., JobResult]] = {
    "count-tokens": token_counts,
    "decontaminate": without_leaks,
    "identify-languages": languages,
    "remove-repeats": without_repeats,
    "scan-secrets": secrets,
    "write-token-shards": token_shards,
    "sentencepiece": sentence_pieces,
    "dedup-simhash": without_near_copies,
    "dedup-embeddings": near_vectors,
    "personal-data": personal_data,
}
