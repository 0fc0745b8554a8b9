from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    flag_leaks,
)
from tablewright.llm.edit_index import EditIndex, substring_edit_distance
from tests.llm import brute_force
from tests.support import assert_rows_equal, get_physical_plan, table_to_rows

BENCHMARK_SCHEMA = "item_id long, text string"
# The benchmark items are synthetic test data.
QUESTION = "Which planet of the solar system has the largest number of moons, and who first saw them through a lens?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "首都是哪一个城市呢"),
    (3, None),
    (4, "?!"),
    (5, "Name four prime numbers"),
]


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=12),
    st.lists(st.integers(1, 4), max_size=25),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


def test_recall_at_max_edit_distance():
    rng, config = Random(7), LeakSearchConfig()

    def sample_words(count: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.3))}" for _ in range(count)]

    def perturb_and_pad(item: list[str], num_edits: int) -> list[str]:
        item = list(item)
        for position in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
            item[position : position + 1] = rng.choice(
                [[], ["new"], ["new", item[position]]]
            )
        return (
            sample_words(rng.randint(0, 20)) + item + sample_words(rng.randint(0, 20))
        )

    items = [sample_words(length) for length in [*range(7, 70), 100, 129, 300] * 3]
    index = EditIndex(pa.array(map(" ".join, items)), config.edit_share, config.recall)
    for edit_ratio, min_recall in [(0, 1), (config.edit_share, 0.95), (0.3, 0)]:
        texts = [perturb_and_pad(item, int(edit_ratio * len(item))) for item in items]
        distances = [brute_force.min_edit_distance(*pair) for pair in zip(items, texts)]
        expected = {
            (i, i, distance)
            for i, distance in enumerate(distances)
            if distance <= index.allowed[i]
        }
        actual = set(index.search(pa.array(map(" ".join, texts))))
        assert actual <= expected and len(actual) >= min_recall * len(expected)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=80)]
)
def test_finds_leaks_among_edge_case_documents(corpus, table, odd_rows, search):
    contaminated_rows = [
        (
            900,
            max((text or "" for _, text in odd_rows), key=len)
            + QUESTION.upper().replace(" ", " \n "),
        ),
        (
            901,
            f"Quiz: {QUESTION.replace('largest', 'greatest')} name FOUR prime-numbers.",
        ),
        (902, "请问首都是哪一个城市呢？"),
    ]
    partial_match_rows = [
        (903, QUESTION[:52]),
        (904, QUESTION[52:]),
        (905, "Name five prime numbers"),
    ]
    docs = corpus(odd_rows + contaminated_rows + partial_match_rows)
    benchmark = table(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
    leaks = find_leaks(docs, benchmark, search)
    assert_rows_equal(leaks, [(900, 1, 0), (901, 1, 1), (901, 5, 0), (902, 2, 0)])
    assert "Exchange" not in get_physical_plan(leaks)


def test_flags_and_removes_contaminated_documents(corpus, table):
    rows = [(1, QUESTION), (1, QUESTION), (2, "clean"), (3, None), (None, QUESTION)]
    benchmark = table(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
    expected_flags = [
        (1, True, [1], 0),
        (2, False, [], None),
        (3, False, [], None),
        (None, True, [1], 0),
    ]
    assert_rows_equal(flag_leaks(corpus(rows), benchmark), expected_flags)
    assert_rows_equal(
        decontaminate(corpus(rows), benchmark), table_to_rows(corpus(rows[2:4]))
    )


def test_decontaminate_evaluates_udf_once_without_join_or_shuffle(corpus, table):
    plan = get_physical_plan(
        decontaminate(
            corpus([(1, QUESTION)]), table(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
        )
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
        and "Exchange" not in plan
    )


def test_empty_tables(corpus, table):
    assert_rows_equal(
        decontaminate(corpus([]), table(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)), []
    )
    assert decontaminate(corpus([(1, QUESTION)]), table(BENCHMARK_SCHEMA)).count() == 1
