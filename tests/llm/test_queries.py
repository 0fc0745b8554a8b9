from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_replace

from tablewright.llm import queries, sql
from tests.llm import brute_force
from tests.support import assert_rows_equal, table_to_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.embedding_near_duplicates, sql.EMBEDDING_NEAR_DUPLICATES_SQL),
    ],
    ids=["repeated_passages", "embedding_near_duplicates"],
)
def test_queries_match_reference_sql(spark, tiny_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{tiny_data}/{name}.parquet"))
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, tiny_data).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, table_to_rows(expected))


@pytest.mark.parametrize(
    "query, search, kinds",
    [
        (
            queries.secret_findings,
            brute_force.base_secrets,
            ("assign", "access", "hex"),
        ),
        (
            queries.personal_data_spans,
            brute_force.formatted_personal_data,
            ("email", "ip", "card", "phone"),
        ),
    ],
)
def test_span_reports_match_brute_force(spark, tiny_data, query, search, kinds):
    expected = []
    for doc_id, text in table_to_rows(
        pq.read_table(f"{tiny_data}/documents.parquet", columns=["doc_id", "text"])
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in search(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, kinds),
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    spans_without_names = regexp_replace("spans", r",name:\d+:\d+", "")
    assert_rows_equal(
        query(spark, tiny_data).withColumn("spans", spans_without_names), expected
    )
