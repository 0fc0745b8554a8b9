import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tablewright.operators import sampling
from tests.support import get_physical_plan, table_to_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return an imbalanced dataset with classes of 1, 12, 25, 25 and 4,937 rows; one class has a null label."""
    label_expr = "CASE WHEN id < 1 THEN 9 WHEN id < 13 THEN NULL WHEN id < 38 THEN 3 WHEN id < 63 THEN 2 ELSE 0 END"
    return spark.range(5000, numPartitions=4).withColumn("label", expr(label_expr))


SAMPLERS = {
    "fraction": lambda df, seed: sampling.sample_fraction(df, 0.1, "id", seed),
    "n": lambda df, seed: sampling.sample_n(df, 500, "id", seed),
    "random": lambda df, seed: sampling.split_random(df, 0.1, "id", seed).where(
        "split = 'test'"
    ),
    "exact": lambda df, seed: sampling.split_exact(df, 0.1, "id", seed).where(
        "split = 'test'"
    ),
    "stratified": lambda df, seed: sampling.split_stratified(
        df, "label", 0.1, "id", seed
    ).where("split = 'test'"),
    "folds": lambda df, seed: sampling.assign_folds(df, 10, "id", seed).where(
        "fold = 3"
    ),
}


@pytest.mark.parametrize("name", SAMPLERS)
def test_samples_are_uniform_and_independent_of_order_and_partitioning(rows, name):
    def sample_ids(df, seed):
        return {row[0] for row in table_to_rows(SAMPLERS[name](df, seed))}

    baseline_ids = sample_ids(rows, 1)
    assert abs(len(baseline_ids) - 500) <= (
        100 if name in ("fraction", "random") else 0
    )
    assert abs(sum(key < 2500 for key in baseline_ids) - len(baseline_ids) / 2) < 50
    assert (
        sample_ids(rows.repartition(7).sortWithinPartitions(desc("id")), 1)
        == baseline_ids
    )
    assert len(sample_ids(rows, 2) & baseline_ids) < 100


def test_rows_without_key_can_be_sampled_then_split(rows):
    sample_df = sampling.sample_fraction(rows.drop("id"), 0.2, None, 1)
    split_sizes = dict(
        sampling.split_random(sample_df, 0.2, None, 1)
        .groupBy("split")
        .count()
        .collect()
    )
    assert split_sizes == pytest.approx({"train": 800, "test": 200}, rel=0.2)


def test_exact_split_avoids_shuffle(rows):
    assert "Exchange" not in get_physical_plan(sampling.split_exact(rows, 0.2, "id", 1))


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_exact_splits_round_up_without_floating_point_error(
    spark, size, share, held_out
):
    splits = [
        row.split
        for row in sampling.split_exact(spark.range(size), share, "id", 1).collect()
    ]
    assert (splits.count("test"), splits.count("train")) == (held_out, size - held_out)


def test_stratified_split_allocates_by_largest_remainder_then_smallest_label(rows):
    split_df = sampling.split_stratified(rows, "label", 0.1, "id", 1)
    quotas_df = split_df.groupBy("label").agg(
        F.max("class_test_rows"), expr("count_if(split = 'test')")
    )
    assert set(table_to_rows(quotas_df)) == {
        (9, 0, 0),
        (None, 1, 1),
        (3, 2, 2),
        (2, 3, 3),
        (0, 494, 494),
    }


def test_folds_are_balanced_overall_and_within_classes(rows):
    folds_pdf = sampling.assign_folds(rows, 7, "id", 1, "label").toPandas().fillna(-1)
    sizes = folds_pdf.groupby(["label", "fold"]).size().unstack(fill_value=0)
    assert list(sizes.columns) == list(range(7))
    assert (
        sizes.max(axis=1) - sizes.min(axis=1)
    ).max() == 1 and sizes.sum().max() - sizes.sum().min() == 1
    assert folds_pdf.class_rows.equals(folds_pdf.groupby("label").id.transform("size"))


def test_stratified_split_and_folds_handle_empty_input(rows):
    assert sampling.split_stratified(
        rows.where("id < 0"), "label", 0.1, "id", 1
    ).isEmpty()
    assert sampling.assign_folds(rows.where("id < 0"), 5, "id", 1, "label").isEmpty()


def test_exact_split_rejects_duplicate_keys(rows):
    with pytest.raises(ValueError, match="unique"):
        sampling.split_exact(rows, 0.5, "label", 1)
