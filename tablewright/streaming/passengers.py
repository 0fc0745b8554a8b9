"""Streaming inference for the passenger survival model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.outcome import JobResult
from tablewright.plans.passengers.features import read_passengers
from tablewright.plans.passengers.survival import fit_and_store, score
from tablewright.sources.tables import Source, inline_table, table_path
from tablewright.storage import exists, make_unique_path, require_disjoint_paths
from tablewright.streaming.feeds import (
    FILES_PER_BATCH,
    run_available_now,
    resolve_stream_source,
    replay,
)

PASSENGER_SCHEMA = (
    "passenger_id BIGINT, survived INT, pclass INT, full_name STRING, sex STRING, age DOUBLE, sibsp INT, parch INT, "
    "ticket STRING, fare DOUBLE, cabin STRING, embarked STRING"
)
SCORE_SCHEMA = "passenger_id BIGINT, survived INT, score DOUBLE, prediction INT"


def score_arrivals(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Score passengers in new Parquet files with a saved model and append each score to a table exactly once."""
    require_disjoint_paths(spark, source, output)
    passengers = resolve_stream_source(
        spark,
        source,
        lambda reader, path: reader.schema(PASSENGER_SCHEMA).parquet(path),
        files_per_batch,
    )
    model = PipelineModel.load(model_folder)
    scores_path = f"{output}/scores"

    # Score per micro-batch so that a vocabulary too large to broadcast can be joined using that batch's hot keys.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score(batch_df, model).write.parquet(
            f"{scores_path}/batch={batch_id}", mode="overwrite"
        )

    report = run_available_now(
        passengers.writeStream.foreachBatch(process_batch), output
    )
    if not exists(spark, scores_path):
        return JobResult(inline_table(spark, [], SCORE_SCHEMA), report)
    return JobResult(
        spark.read.schema(SCORE_SCHEMA).parquet(scores_path).drop("batch"), report
    )


def stream_passenger_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on labelled passengers, replay all passengers through :func:`score_arrivals` and return the scores."""
    output_dir = make_unique_path(spark, "passenger-stream")
    fit_and_store(read_passengers(spark, data_dir), f"{output_dir}/model")
    return score_arrivals(
        spark,
        replay(spark, table_path(data_dir, "passengers")),
        f"{output_dir}/model",
        output_dir,
    ).table
