"""Tests for wine jobs whose expected results cannot be expressed in SQL."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.wine import models
from tablewright.storage import list_names, get_shared_folder
from tests import brute_force
from tests.support import read_pandas_table


@pytest.fixture(scope="module")
def wines(odd_data):
    return read_pandas_table(odd_data, "wine_samples").set_index("row_id").sort_index()


def test_probabilities_match_reference_softmax_regression(spark, odd_data, wines):
    features = wines.drop(columns="wine").dropna()
    labels = wines.wine[features.index].dropna()
    train = features.loc[labels.index]
    scaled = (features - train.min()) / (train.max() - train.min())
    weights = brute_force.fit_softmax_regression(
        scaled.loc[labels.index].to_numpy(), labels.to_numpy(int) - 1
    )
    result = (
        models.wine_multinomial_probabilities(spark, odd_data)
        .toPandas()
        .sort_values("row_id")
    )
    probs = result[["p_1", "p_2", "p_3"]].to_numpy()
    np.testing.assert_allclose(
        probs,
        brute_force.softmax(scaled.to_numpy() @ weights[:-1] + weights[-1]),
        atol=1e-4,
    )
    assert (result.prediction == probs.argmax(axis=1) + 1).all()


def test_feature_sets_use_same_train_validation_split(spark, odd_data, wines):
    result = models.wine_compare_feature_sets(spark, odd_data).toPandas()
    assert (
        len(result) == 3 * len(wines.dropna())
        and result.groupby("row_id").split.nunique().max() == 1
    )
    for _, validation in result[result.split == "validation"].groupby("feature_set"):
        assert len(validation) == math.ceil(len(wines.dropna()) / 5)
        assert set(validation.validation_accuracy) == {
            (validation.prediction == validation.wine).mean()
        }
        assert validation.validation_accuracy.min() >= 0.78 - 1.5 / math.sqrt(
            len(validation)
        )


def test_strong_noise_brings_accuracy_close_to_chance(spark, small_data):
    trials = models.wine_noise_robustness(spark, small_data).toPandas()
    summary = trials.iloc[0]
    assert list(trials.trial) == list(range(1, 51))
    assert summary.clean_accuracy >= 0.78 - 1.5 / math.sqrt(summary.test_rows)
    assert 0.25 < summary.ci_low < trials.accuracy.mean() < summary.ci_high < 0.55
    assert summary.std_error == pytest.approx(
        trials.accuracy.std(ddof=0) / math.sqrt(50)
    )
