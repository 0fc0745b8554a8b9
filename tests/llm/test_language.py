import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tablewright.llm.language import (
    NUM_FEATURES,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tablewright.llm.queries import language_predictions
from tablewright.sources.tables import read_table
from tests.support import assert_rows_equal, table_to_rows

HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"


@pytest.fixture(scope="module")
def model(spark, small_data):
    train_docs = read_table(spark, small_data, "documents").where(
        f"NOT {HOLDOUT_FILTER}"
    )
    return fit_language_model(train_docs, TrainingConfig(shard_rows=200))


def test_holdout_accuracy_and_calibration(spark, small_data, model):
    predictions = identify_languages(
        read_table(spark, small_data, "documents").where(HOLDOUT_FILTER), model
    ).toPandas()
    accuracy = (predictions.lang == predictions.lang_pred).mean()
    assert accuracy >= 0.98 and abs(predictions.score.mean() - accuracy) < 0.03
    assert (predictions.score >= 0.5).mean() >= 0.99


def test_weights_are_sparse(model):
    num_seen_features = np.count_nonzero(model.idf < model.idf.max())
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.6 * num_seen_features * len(model.languages)
        < NUM_FEATURES
    )


def test_batched_logits_match_single_row_logits(model, stored_texts):
    texts = ["", "x", stored_texts[0], "!", "la", stored_texts[1]]
    assert np.allclose(
        model.logits(pa.array(texts)),
        [model.logits(pa.array([text]))[0] for text in texts],
    )


def test_edge_case_texts(corpus, odd_rows, model):
    rows = [*odd_rows, (900, "12 + 3 ́")]
    for text, language, score in table_to_rows(
        identify_languages(corpus(rows), model).select("text", "lang_pred", "score")
    ):
        if any(character.isalpha() for character in text or ""):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)
    filtered_docs = filter_by_language(
        corpus([odd_rows[0], (1, None), (2, "123")]), model
    )
    assert_rows_equal(filtered_docs, table_to_rows(corpus([odd_rows[0]])))


def test_predictions_ignore_holdout_labels_and_source_column(
    spark, tiny_data, tmp_path
):
    overrides = {
        "lang": expr(f"if({HOLDOUT_FILTER}, 'xx', lang)"),
        "source": lit(None).cast("string"),
    }
    read_table(spark, tiny_data, "documents").withColumns(overrides).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        language_predictions(spark, str(tmp_path)),
        table_to_rows(language_predictions(spark, tiny_data)),
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([("words", None), (None, "en")], ["und", "und"]),
        (
            [("the cat", "en"), ("le chien", "fr"), ("the cat", None)],
            ["en", "fr", "en"],
        ),
    ],
)
def test_empty_or_minimal_training_data(table, rows, expected):
    docs = table("text string, lang string", *rows)
    assert (
        identify_languages(docs, fit_language_model(docs))
        .toArrow()["lang_pred"]
        .to_pylist()
        == expected
    )
