"""Utilities for applying batch functions to a text corpus and splitting text batches into characters and words."""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_schema, column
from tablewright.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    random_odd_multipliers,
    concat_ranges,
)
from tablewright.operators.joins import can_broadcast
from tablewright.storage import checkpoint

# Bytes of text a task processes at a time, to bound memory use. A larger document gets its own chunk and is not split.
CHUNK_BYTES = 2**19
NUM_CODE_POINTS = 0x110000
SPACE = ord(" ")
# Kana and Han are written without spaces, so each of their characters counts as a word.
UNSPACED_SCRIPTS = range(0x3040, 0xA000)
POSITION_MULTIPLIERS = random_odd_multipliers(1, 1024)

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_version() -> Column:
    """Return a content hash that distinguishes texts whose ``doc_id`` is duplicated or null."""
    return xxhash64("text")


def drop_versions(docs: DataFrame, versions_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``versions_to_drop`` on ``doc_id`` and ``version``, broadcasting it if small to avoid a shuffle."""
    doc_id_col = temp_column_name(docs, "doc_id")
    version_col = temp_column_name(docs, "version")
    keys = checkpoint(
        versions_to_drop.select("doc_id", "version").toDF(doc_id_col, version_col)
    )
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        text_version() == col(version_col)
    )
    return docs.join(
        broadcast(keys) if can_broadcast(keys) else keys.hint("merge"),
        join_condition,
        "left_anti",
    )


def temp_column_name(docs: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is longer than every existing one, so it cannot collide."""
    return prefix + "_" * max(map(len, docs.columns))


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def annotate(
    docs: DataFrame,
    batch_fn: BatchFunction,
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to chunks of texts, without a shuffle.

    Only the texts are sent to Python. Other columns stay in the JVM, and those named in ``schema`` are replaced.
    """
    schema = as_schema(schema)
    fields = list(to_arrow_type(schema))

    def annotate_chunk(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values).cast(field.type)
            for values, field in zip(batch_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                yield annotate_chunk(texts[chunk])

    # Wrap the UDF in a generator (inline) so a downstream filter on its result does not evaluate it again.
    annotations = inline(array(annotate_batches(sanitised_text())))
    return docs.select(*map(column, docs.drop(*schema.names).columns), annotations)


def code_points(texts: Ragged) -> np.ndarray:
    return np.frombuffer(str(texts.values.data, "utf-8").encode("utf-32-le"), np.uint32)


def code_points_per_text(texts: pa.Array) -> Ragged:
    """Return the code points of each text."""
    return Ragged(
        code_points(Ragged.from_arrow(texts)),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that match a regex character class."""
    all_chars = (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(NUM_CODE_POINTS, bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def case_folding_table(character_class: str = r"[\p{L}\p{M}\p{N}]") -> np.ndarray:
    """Build a lookup table that maps code points in a character class to lowercase and all others to zero."""
    table = np.where(
        character_class_mask(character_class),
        np.arange(NUM_CODE_POINTS, dtype=np.uint32),
        np.uint32(0),
    )
    uppercase_codes = np.flatnonzero(character_class_mask(r"[\p{Lu}\p{Lt}]"))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def split_at_spaces(
    texts: Ragged, extra_boundaries: Sequence[int] | np.ndarray = range(0)
) -> tuple[Ragged, Ragged]:
    """Split texts before each run of spaces. Return the distinct segments and each text's segment indices.

    Most segments in a batch are duplicates, so this saves a lot of work for tokenizers that never merge across them.
    """
    is_space = texts.values == SPACE
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[texts.offsets] = is_boundary[extra_boundaries] = True
    boundaries = np.flatnonzero(is_boundary)
    segments, segment_indices = Ragged(texts.values, boundaries).distinct()
    return segments, Ragged(segment_indices, np.searchsorted(boundaries, texts.offsets))


@dataclass(frozen=True)
class Words:
    """The alphanumeric runs in a batch: their offsets and their case-insensitive 64-bit hashes, grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: Ragged, folding_table: np.ndarray) -> "Words":
        folded = folding_table.take(texts.values)
        in_word = folded != 0
        joinable = in_word & (
            folded - np.uint32(UNSPACED_SCRIPTS.start) >= len(UNSPACED_SCRIPTS)
        )
        continues_word = np.zeros(len(folded) + 1, bool)
        continues_word[1:-1] = joinable[1:] & joinable[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1

        # Separator characters fold to zero, so they do not affect the hash of the preceding word.
        first = starts[0] if len(starts) else len(folded)
        positions = concat_ranges(0, np.diff(starts, append=len(folded)))
        positions &= len(POSITION_MULTIPLIERS) - 1
        terms = POSITION_MULTIPLIERS.take(positions)
        terms *= folded[first:]
        return cls(
            starts,
            ends,
            Ragged(
                np.add.reduceat(terms, starts - first),
                np.searchsorted(starts, texts.offsets),
            ),
        )
