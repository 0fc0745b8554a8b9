"""Language identification: sparse multinomial logistic regression on TF-IDF weighted character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al. 2013), which
sets most of them to exactly zero. The probabilities are then calibrated by temperature scaling on held-out rows
(Guo et al. 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, row_number, xxhash64

from tablewright.execution import collect_bounded
from tablewright.functions.batches import from_matrix, to_matrix
from tablewright.functions.columns import literal
from tablewright.llm.ragged import lengths_to_offsets, concat_ranges, find_runs
from tablewright.llm.texts import (
    annotate,
    code_points_per_text,
    case_folding_table,
    temp_column_name,
    text_chunks,
    sanitised_text,
)
from tablewright.storage import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
NUM_FEATURES = 2**FEATURE_BITS
TEMPERATURES = np.geomspace(0.02, 20, 200)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and FTRL hyperparameters.

    ``max_rows`` caps the labelled documents used for training and calibration, with an equal quota per language.
    Each task trains on about ``shard_rows`` of them for ``steps`` mini-batches, and the optimiser states are averaged.
    """

    max_rows: int = 12_000
    calibrate_every: int = 5
    shard_rows: int = 1_600
    steps: int = 400
    batch_rows: int = 16
    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``slots`` maps each feature to its row in ``weights``; unused features share a zero row."""

    languages: Sequence[str]
    folding: np.ndarray
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _tf_idf(texts, self.folding, self.idf)
        return _sum_rows_by_group(
            rows, self.weights[self.slots[features]] * values[:, None], len(texts)
        )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and non-null ``lang``. Document frequencies are computed before sampling."""
    examples = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitised_text().alias("text")
    )
    examples = examples.filter(col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        collect_bounded(examples.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = sorted(doc_counts)
    folding = case_folding_table(r"[\p{L}\p{M}]")
    idf = (
        np.log(
            (1 + sum(doc_counts.values()))
            / (1 + _document_frequencies(examples, folding))
        ).astype(np.float32)
        + 1
    )
    model = LanguageModel(
        languages,
        folding,
        idf,
        np.zeros(NUM_FEATURES, np.int32),
        np.zeros((1, len(languages))),
    )
    if not languages:
        return model
    sample = checkpoint(_sample_distinct_texts(examples, doc_counts, config))
    model = _fit_weights(model, sample.filter("NOT calibrates"), config)
    return replace(
        model, temperature=_fit_temperature(model, sample.filter("calibrates"))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    output_cols: Sequence[str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the most likely language of each full text and its probability. Ties are broken alphabetically.

    Predictions depend only on the text. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the model had no training data.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list:
        if not model.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        probabilities = softmax(model.logits(texts) / model.temperature)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(model.languages)
        )
        return [labels.take(label_indices), probabilities.max(axis=1) * has_letter]

    return annotate(docs, predict, f"{output_cols[0]} string, {output_cols[1]} double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If the model has none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitised_text().rlike(r"\p{L}"))
    language_col = temp_column_name(docs, "language")
    score_col = temp_column_name(docs, "score")
    is_accepted = col(language_col).isin(*(languages or model.languages)) & (
        col(score_col) >= min_score
    )
    return (
        identify_languages(docs, model, (language_col, score_col))
        .filter(is_accepted)
        .drop(language_col, score_col)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def ngram_counts(
    texts: pa.Array, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, features and counts of hashed n-grams. Separators between words collapse to one space."""
    code_points = code_points_per_text(texts)
    boundaries = np.repeat(code_points.offsets, 2)[1:-1]
    folded = np.insert(folding.take(code_points.values), boundaries, 0)
    starts = code_points.offsets + 2 * np.arange(len(code_points) + 1)
    keep_mask = folded != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts[:-1]] = True
    folded = folded[keep_mask] + np.uint32(1)
    lengths = np.add.reduceat(keep_mask, starts[:-1], dtype=np.int64)

    key_type = np.uint32 if len(texts) < 2 ** (32 - FEATURE_BITS) else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_type) << FEATURE_BITS, lengths
    )
    keys = []
    hashes = np.zeros(len(folded) + 1, np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(folded))):
        hashes = (hashes[:-1] + folded[offset:]) * np.uint32(0x9E3779B1)
        within_text = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys.append(
            (hashes >> (32 - FEATURE_BITS) | row_prefixes[offset:])[within_text]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(keys)
    return *np.divmod(keys[run_starts].astype(np.int64), NUM_FEATURES), counts


def train_ftrl(
    texts: pa.Array, labels: np.ndarray, model: LanguageModel, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run FTRL on mini-batches that sample each language with equal probability.

    Returns the observed features and the two FTRL accumulators for each feature and language.
    """
    parts = [
        (chunk.start, *_tf_idf(texts[chunk], model.folding, model.idf))
        for chunk in text_chunks(texts)
    ]
    lengths = np.bincount(
        np.concatenate([start + rows for start, rows, _, _ in parts]),
        minlength=len(texts),
    )
    features, columns = np.unique(
        np.concatenate([part[2] for part in parts]), return_inverse=True
    )
    values = np.concatenate([part[3] for part in parts])
    offsets = lengths_to_offsets(lengths)

    linear, squares = np.zeros((2, len(features), len(model.languages)), np.float32)
    sample_weights = 1 / np.bincount(labels)[labels]
    shape = config.steps, config.batch_rows
    for batch in np.random.default_rng(0).choice(
        len(texts), shape, p=sample_weights / sample_weights.sum()
    ):
        entries, rows = concat_ranges(offsets[batch], lengths[batch]), np.repeat(
            np.arange(len(batch)), lengths[batch]
        )
        active, inverse = np.unique(columns[entries], return_inverse=True)
        weights = _ftrl_weights(linear[active], squares[active], config)
        inputs = values[entries, None]
        errors = softmax(
            _sum_rows_by_group(rows, weights[inverse] * inputs, len(batch))
        )
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradient = _sum_rows_by_group(inverse, errors[rows] * inputs, len(active))
        sigma = (
            np.sqrt(squares[active] + gradient**2) - np.sqrt(squares[active])
        ) / config.rate
        linear[active] += gradient - sigma * weights
        squares[active] += gradient**2
    return features, linear, squares


def _ftrl_weights(
    linear: np.ndarray, squares: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the linearised past losses plus the elastic-net penalty."""
    thresholded = np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0)
    return -thresholded / (
        (config.smoothing + np.sqrt(squares)) / config.rate + config.l2
    )


def _tf_idf(
    texts: pa.Array, folding: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, features, counts = ngram_counts(texts, folding)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        rows,
        features,
        values / np.sqrt(np.bincount(rows, values**2), dtype=np.float32)[rows],
    )


def _sum_rows_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in matrix.T], axis=1
    )


def _document_frequencies(examples: DataFrame, folding: np.ndarray) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                totals += np.bincount(
                    ngram_counts(batch["text"][chunk], folding)[1],
                    minlength=NUM_FEATURES,
                )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["feature", "docs"]
        )

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["docs"].to_numpy(), NUM_FEATURES
    )


def _sample_distinct_texts(
    examples: DataFrame, doc_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts by hash, so duplicates cannot dominate the sample or leak into the calibration split."""
    languages = sorted(doc_counts)
    quota = max(1, config.max_rows // len(doc_counts))
    label = array_position(literal(languages), col("lang")).cast("int") - 1
    doc_count = literal([doc_counts[language] for language in languages])[col("label")]
    sampled = (
        examples.select(label.alias("label"), "text")
        .filter(pmod(xxhash64("text"), doc_count) < quota)
        .distinct()
    )
    ranked = sampled.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy(xxhash64("text")))
    )
    return ranked.filter(col("rank") <= quota).withColumn(
        "calibrates", col("rank") % config.calibrate_every == 0
    )


def _fit_weights(
    model: LanguageModel, sample: DataFrame, config: TrainingConfig
) -> LanguageModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        features, linear, squares = train_ftrl(texts, labels, model, config)
        flat_indices = features[:, None] * len(model.languages) + np.arange(
            len(model.languages)
        )
        return pa.table(
            {
                "cell": flat_indices.ravel(),
                "linear": linear.ravel(),
                "squares": squares.ravel(),
            }
        )

    num_shards = max(1, ceil(sample.count() / config.shard_rows))
    states = (
        sample.withColumn("shard", pmod(F.hash("text"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, linear float, squares float")
        .groupBy("cell")
        .agg(
            *[(F.sum(name) / num_shards).alias(name) for name in ("linear", "squares")]
        )
        .filter(F.abs("linear") > config.l1)
        .toArrow()
    )
    features, language_indices = np.divmod(
        states["cell"].to_numpy(), len(model.languages)
    )
    active_features = np.unique(features)
    slots = np.zeros(NUM_FEATURES, np.int32)
    slots[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.zeros((len(active_features) + 1, len(model.languages)), np.float32)
    weights[slots[features], language_indices] = _ftrl_weights(
        states["linear"].to_numpy(), states["squares"].to_numpy(), config
    )
    return replace(model, slots=slots, weights=weights)


def _fit_temperature(model: LanguageModel, sample: DataFrame) -> float:
    """Return the temperature that minimises cross-entropy.

    Label smoothing with the weight of one row keeps it away from zero when every prediction is correct.
    """
    scored = annotate(
        sample, lambda texts: [from_matrix(model.logits(texts))], "logits array<double>"
    )
    scored = scored.select("label", "logits").toArrow()
    if not len(scored):
        return 1.0
    logits = to_matrix(scored["logits"].combine_chunks())
    targets = len(scored) * np.eye(len(model.languages))[
        scored["label"].to_numpy()
    ] + 1 / len(model.languages)
    losses = [
        -np.sum(targets * np.log(softmax(logits / temperature) + 1e-300))
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
