"""Detect and redact personal data (PII) using validated patterns and a skip-chain CRF entity tagger."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tablewright.functions.columns import column
from tablewright.llm.entity_examples import Span
from tablewright.llm.entity_tagger import LABELS, EntityTagger, default_tagger
from tablewright.llm.texts import annotate, temp_column_name
from tablewright.llm.written_formats import FORMAT_KINDS, find_pattern_spans

PII_KINDS = FORMAT_KINDS + LABELS[1:]
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(
    docs: DataFrame, tagger: EntityTagger | None = None
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)`` structs, ordered by ``PII_KINDS`` and then by start.

    Offsets are in code points and ``end`` is exclusive. Tagger spans never replace pattern matches. Null and empty
    texts have no spans. Each row is scanned independently and in full.
    """
    tagger = tagger or default_tagger()
    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return annotate(
        docs,
        lambda texts: [pa.array(find_pii_spans(texts, tagger), SPANS_TYPE)],
        schema,
    )


def redact_personal_data(
    docs: DataFrame, tagger: EntityTagger | None = None, length: str = "n_chars"
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    The ``length`` column is updated if present. Rows without spans, including null texts, are unchanged.
    """
    tagger = tagger or default_tagger()

    def redact(texts: pa.Array) -> list[pa.Array]:
        text_spans = zip(texts, find_pii_spans(texts, tagger))
        return [
            pa.array(
                [
                    _redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in text_spans
                ],
                pa.string(),
            )
        ]

    # The Python worker returns only modified texts; unchanged rows are null.
    redacted_col = temp_column_name(docs, "redacted")
    redacted_docs = annotate(docs, redact, f"{redacted_col} string")
    updates = {"text": coalesce(redacted_col, "text")}
    if length in docs.columns:
        updates[length] = coalesce(
            F.length(redacted_col).cast(docs.schema[length].dataType), column(length)
        )
    return redacted_docs.withColumns(updates).drop(redacted_col)


def find_pii_spans(texts: pa.Array, tagger: EntityTagger) -> list[list[Span]]:
    spans = [find_pattern_spans(text) for text in texts.to_pylist()]
    for text_index, span in sorted(
        tagger.tag(texts, spans), key=lambda tagged: PII_KINDS.index(tagged[1][0])
    ):
        spans[text_index].append(span)
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
