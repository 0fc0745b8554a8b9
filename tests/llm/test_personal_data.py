from copy import copy
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.entity_examples import generate_synthetic_examples
from tablewright.llm.entity_tagger import LABELS, default_tagger
from tablewright.llm.personal_data import (
    find_personal_data,
    find_pii_spans,
    redact_personal_data,
)
from tablewright.llm.skip_chain import Graph, RandomField
from tablewright.llm.written_formats import find_pattern_spans
from tests.llm import brute_force
from tests.support import assert_rows_equal, table_to_rows

# All names, addresses and numbers in this file are synthetic test data.
LETTER = (
    "Dear Orla Quenby,\nwe met in Boston. Later Quenby said that Boston was cold. The Quenbys live at 12 Larch Street, "
    "far away. Her passport number is X1234567. Write to ivo.brandt@mail.example, since Brandt has +1 (202) 555-0147."
)
REDACTED_LETTER = (
    "Dear [NAME],\nwe met in Boston. Later [NAME] said that Boston was cold. The [NAME] live at [ADDRESS], "
    "far away. Her passport number is [IDENTIFIER]. Write to [EMAIL], since [NAME] has [PHONE]."
)
FRAGMENTS = [
    *"@.-+ (é𝔘a0",
    "x.y",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    "4111 1111",
    "11111111",
    "+49 30",
    "0000",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.formatted_personal_data(text)


def test_long_runs_take_linear_time():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1 " + "@a.b" * 10**5
        )[0][0]
        == "email"
    )


def test_pii_spans_in_edge_case_documents(corpus, odd_rows):
    for text, spans in table_to_rows(
        find_personal_data(corpus(odd_rows)).select("text", "spans")
    ):
        expected = brute_force.formatted_personal_data(text)
        assert [tuple(span.values()) for span in spans[: len(expected)]] == expected
        # The only names in these texts are words that also appear in the local part of an email address.
        assert all(
            f"{text[span['start'] : span['end']].lower()}." in text
            for span in spans[len(expected) :]
        )


def test_repeated_word_without_context_cue_is_not_tagged_as_name():
    assert find_pii_spans(pa.array(["We like Tarvel. " * 80]), default_tagger()) == [[]]


def test_redaction(corpus):
    rows = [
        (1, LETTER),
        (2, None),
        (3, ""),
        (None, "Nothing here."),
        (5, "+4222222222222@a.b"),
    ]
    expected = [(1, REDACTED_LETTER), *rows[1:4], (5, "[EMAIL]")]
    assert_rows_equal(
        redact_personal_data(corpus(rows)), table_to_rows(corpus(expected))
    )
    assert_rows_equal(redact_personal_data(corpus([])), [])


def test_skip_edges_detect_mentions_without_context_cues():
    examples = generate_synthetic_examples(200, seed=1)
    expected = {
        (row, *span)
        for row, (text, spans) in enumerate(examples)
        for span in spans
        if text[span[2]] != "@"
    }

    def predict_spans(tagger) -> set:
        spans = find_pii_spans(pa.array([text for text, _ in examples]), tagger)
        return {
            (row, *span)
            for row, row_spans in enumerate(spans)
            for span in row_spans
            if span[0] in LABELS
        }

    linear_chain_tagger = copy(default_tagger())
    linear_chain_tagger.field = replace(
        linear_chain_tagger.field, pairwise=linear_chain_tagger.field.pairwise.copy()
    )
    linear_chain_tagger.field.pairwise[-2:] = 0
    predicted = predict_spans(default_tagger())
    assert len(predicted & expected) >= 0.94 * max(len(predicted), len(expected))
    assert len(predict_spans(linear_chain_tagger) ^ expected) > 3 * len(
        predicted ^ expected
    )


def test_message_passing_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(0)
    field = RandomField(
        rng.normal(size=(3, 4)).astype("f4"), rng.normal(0, 0.5, (2, 3, 3)).astype("f4")
    )
    for num_skip_edges, tolerance in [(0, 1e-5), (1, 0.02)]:
        edges = [
            (np.arange(3), np.arange(1, 4)),
            (np.full(num_skip_edges, 0), np.full(num_skip_edges, 3)),
        ]
        exact = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            pairwise_score = sum(
                weights[labels[a], labels[b]].sum()
                for weights, (a, b) in zip(field.pairwise, edges)
            )
            exact[labels, range(4)] += np.exp(
                field.unary[labels, range(4)].sum() + pairwise_score
            )
        marginals = field.marginals(Graph(np.arange(4)[None], edges[:1], edges[1:]))
        assert np.allclose(marginals, exact / exact.sum(axis=0), atol=tolerance)
