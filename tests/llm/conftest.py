import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

from tablewright.llm.pieces import load_piece_transducer
from tablewright.llm.queries import PIECE_MODEL_FILE
from tablewright.llm.texts import get_tokenizer_path

# Use deterministic examples and disable timing checks so that results do not depend on machine load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "spans",
    "n_tokens",
    "fingerprint",
    "content",
    "start",
    "blob",
    "rank",
    "a.b",
)


@pytest.fixture
def corpus(table):
    """Return a factory that builds documents from ``(doc_id, text)`` rows, adding columns to test name collisions."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return lambda rows: table(schema, *[(*row, *CONFLICTING_COLUMNS) for row in rows])


@pytest.fixture(scope="session")
def stored_texts(tiny_data) -> list[str]:
    return pq.read_table(f"{tiny_data}/documents.parquet")["text"].to_pylist()


@pytest.fixture(scope="session")
def odd_rows(stored_texts) -> list[tuple]:
    """Return rows covering typical texts, edge cases, a text longer than a chunk, a duplicate row and a null ID."""
    edge_cases = [
        None,
        "",
        " ",
        "\n\t \r\n",
        "x",
        "  two  spaces ",
        "ﬁ 𝔘 中文 é é İ ΣΑΣ ß\x00\x01",
        "a" * 3000,
    ]
    texts = [
        *stored_texts[:40],
        *edge_cases,
        "\n".join(stored_texts) + " the end " * 9000,
    ]
    rows = list(zip(range(-3, len(texts)), texts))
    return [*rows, rows[1], (None, stored_texts[0])]


@pytest.fixture(scope="session")
def transducer():
    return load_piece_transducer(get_tokenizer_path(PIECE_MODEL_FILE))
