import pyarrow.parquet as pq

import corpus_pipeline
from tablewright.llm.pieces import decode_pieces
from tablewright.sources.tables import read_table
from tests.support import table_to_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_all_stages(spark, table, tiny_data, tmp_path, transducer):
    source_rows = table_to_rows(pq.read_table(f"{tiny_data}/documents.parquet"))
    benchmark_text = pq.read_table(f"{tiny_data}/benchmark.parquet")["text"][0].as_py()
    words = (
        " ".join(text for _, text, lang, _, _ in source_rows if lang == "en")
        .lower()
        .split()
    )
    clean_texts = [
        " ".join(filter(str.isalpha, words[start:3000:7])) for start in range(3)
    ]
    # The email address is synthetic test data.
    injected_texts = [
        None,
        "12 34",
        clean_texts[0],
        clean_texts[0].upper(),
        f"{clean_texts[1]} {benchmark_text}",
        f"{clean_texts[2]} someone@mail.example",
    ]
    injected_rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in enumerate(injected_texts, 1000)
    ]
    docs = table(DOCUMENT_SCHEMA, *source_rows, *injected_rows)
    docs.selectExpr("*", "'own' AS score", "'own' AS fingerprint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, tiny_data, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = (
        decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), transducer)
        .toPandas()
        .set_index("doc_id")
    )
    assert result.text[result.index >= 1000].to_dict() == {
        1002: clean_texts[0],
        1005: f"{clean_texts[2]} [EMAIL]",
    }
    assert (
        len(result) > 0.85 * len(source_rows)
        and result.text.is_unique
        and result.round_trip.all()
    )
    assert (result.n_chars == result.text.str.len()).all() and set(result.score) == set(
        result.fingerprint
    ) == {"own"}


def test_pipeline_handles_empty_table(spark, table, tiny_data):
    docs = table(DOCUMENT_SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(DOCUMENT_SCHEMA).dtypes, name
        docs = stage(spark, docs, tiny_data)
    assert not table_to_rows(docs)
