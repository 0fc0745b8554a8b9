"""Exact substring deduplication across documents, using one run-length index per shard.

A *window* is a substring of ``min_bytes`` bytes. An index of the whole corpus does not fit in one task, so the data is
sharded by content. Each window has an *anchor* (its minimizer), the minimum hash of its fixed-length substrings, and
each anchor has a *home*, the first document that contains it. Equal windows have the same anchor and therefore the
same home. The home's passages are indexed, all other passages with that home are streamed against the index, and long
matches are marked as duplicates.

A window may share its anchor with the home without matching it in full, yet still duplicate a third document. These
few unresolved windows are reprocessed, with the whole window as the anchor, until none remain. Hashes therefore only
determine partitioning. A byte is removed only after an exact match in the index.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.ragged import (
    Ragged,
    bounded_slices,
    byte_width,
    lengths_to_offsets,
    pack_uints,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
    find_runs,
    find_true_runs,
    unpack,
)
from tablewright.llm.run_length_index import RunLengthIndex
from tablewright.operators.joins import join_lookup
from tablewright.storage import checkpoint

ANCHOR_SHARE = 0.64
ANCHORS_PER_BLOCK_BYTE = 1 / 8
HASH_BATCH_SIZE = 2**17
INDEX_BYTES, STREAMED_AT_ONCE = 2**19, 2**21
# Positions are offset by the text's *origin*, a hash stored above these bits, so texts sharing an id never overlap.
POSITION_BITS = 32

ROUTED_SCHEMA = "doc_id long, start long, content binary, home long, home_block long, is_home boolean"
# Each row is a duplicate span or, if ``content`` is set, a passage that is still unresolved.
MATCH_RESULT_SCHEMA = "doc_id long, start long, end long, content binary"


@dataclass(frozen=True)
class ShardSizes:
    """Document chunk size (``stretch_bytes``) and approximate task batch size (``block_bytes``). Neither affects results."""

    stretch_bytes: int = 2**16
    block_bytes: int = 2**22


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans ``(start, end)`` and the ``kept``
    bytes, which may begin or end mid-character. Texts are UTF-8, and null is treated as empty. Matches never cross
    document boundaries, and repeats within a document are kept. Rows with the same id are not deduplicated against
    each other, and each gets the result for its own text. Rows with a null id are excluded from matching.
    """
    if min_bytes < 2:
        raise ValueError("A repeated passage has at least two bytes")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).cast("binary").alias("content"),
    )
    origin = shiftleft(
        shiftrightunsigned(xxhash64("content"), POSITION_BITS + 1), POSITION_BITS
    )
    texts = texts.withColumn("origin", origin)
    joined = texts.join(
        _merge_spans(_find_repeated_spans(texts, min_bytes, sizes)),
        ["doc_id", "origin"],
        "left",
    )
    return joined.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        when(col("removed").isNull(), col("content"))
        .otherwise(_content_outside_spans())
        .alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, window: int, sizes: ShardSizes) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of spans that occur in an earlier document. Spans may overlap."""
    offsets = sequence(
        lit(0).cast("long"), F.length("content") - window, lit(sizes.stretch_bytes)
    )
    chunk = substring(
        "content", (col("offset") + 1).cast("int"), sizes.stretch_bytes + window - 1
    )
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (F.length("content") >= window)
    )
    passages = eligible_texts.withColumn("offset", explode(offsets)).select(
        "doc_id", (col("origin") + col("offset")).alias("start"), chunk.alias("content")
    )

    span_dfs = [passages.select("doc_id", "start", col("start").alias("end")).limit(0)]
    for iteration in count():
        router = _Router.fitting(passages, window, iteration, sizes.block_bytes)
        if router is None:
            return reduce(DataFrame.unionByName, span_dfs)
        match_results = _checkpoint_and_free_shuffle(
            _match_in_shards(
                _checkpoint_and_free_shuffle(router.route(passages)),
                window,
                sizes.block_bytes,
            )
        )
        span_dfs.append(match_results.filter("content IS NULL").drop("content"))
        passages = match_results.filter("content IS NOT NULL").drop("end")


def _checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files immediately, as they are about as large as the corpus."""
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


@dataclass(frozen=True)
class _Router:
    """Finds the home of every anchor shared by multiple documents and extracts the passages around those anchors.

    Each block of text sends its anchors to hash buckets, at most twice per anchor regardless of frequency, and the
    buckets return the homes of the shared ones. Anchors are shuffled as packed records, one row per block and bucket.
    """

    window: int
    anchor_bytes: int
    seed: int
    blocks: int
    keys_per_bucket: int
    first_doc: int
    doc_bytes: int

    @classmethod
    def fitting(
        cls, passages: DataFrame, window: int, iteration: int, block_bytes: int
    ) -> "_Router | None":
        aggregates = (
            F.count("*"),
            F.sum(F.length("content")),
            F.min("doc_id"),
            F.max("doc_id"),
        )
        num_rows, total_bytes, first_doc, last_doc = passages.agg(*aggregates).first()
        if first_doc == last_doc:
            return None
        anchor_bytes = window if iteration else ceil(ANCHOR_SHARE * window)
        estimated_anchors = (
            (total_bytes - num_rows * (window - 1)) * 2 / (window - anchor_bytes + 2)
        )
        num_blocks = ceil(
            max(total_bytes, estimated_anchors / ANCHORS_PER_BLOCK_BYTE) / block_bytes
        )
        # Key collisions only add work. Short keys pay off in the first iteration; later they would force an extra one.
        keys_per_bucket = 2**62 // num_blocks if iteration else 2**32
        return cls(
            window,
            anchor_bytes,
            iteration,
            num_blocks,
            keys_per_bucket,
            first_doc,
            byte_width(last_doc - first_doc),
        )

    def route(self, passages: DataFrame) -> DataFrame:
        block = pmod(xxhash64("doc_id", "start"), lit(self.blocks))
        blocks = passages.withColumn("block", block).repartition("block")
        message_schema = "block long, bucket long, records binary"
        anchor_messages = blocks.groupBy("block").applyInArrow(
            lambda rows: self._announce(rows), message_schema
        )
        home_messages = anchor_messages.groupBy("bucket").applyInArrow(
            lambda rows: self._elect(rows), message_schema
        )
        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(home_messages.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda rows, homes: self._cut(rows, homes), ROUTED_SCHEMA
        )

    def _announce(self, passages: pa.Table) -> pa.Table:
        rows, _, _, keys = self._anchors(Ragged.from_arrow(passages["content"]))
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = passages["doc_id"].to_numpy()[rows[order]]
        starts, _ = find_runs(keys)
        min_max_ids = np.stack(
            [
                np.minimum.reduceat(doc_ids, starts),
                np.maximum.reduceat(doc_ids, starts),
            ],
            axis=1,
        ).ravel()
        keys = np.repeat(keys[starts], 2)
        is_distinct = run_start_mask(keys, min_max_ids)
        buckets, tags = np.divmod(keys[is_distinct], self.keys_per_bucket)
        buckets, records = self._records(
            buckets, tags, min_max_ids[is_distinct] - self.first_doc
        )
        return pa.table(
            {
                "block": pa.repeat(passages["block"][0], len(buckets)),
                "bucket": buckets,
                "records": records,
            }
        )

    def _elect(self, anchor_messages: pa.Table) -> pa.Table:
        blocks, tags, doc_ids = self._fields(anchor_messages, "block", 2)
        order = np.argsort(tags)
        _, sizes = find_runs(tags[order])
        order = order[np.repeat(sizes > 1, sizes)]
        blocks = blocks[order]
        tags = tags[order]
        doc_ids = doc_ids[order] + self.first_doc
        starts, sizes = find_runs(tags)
        homes = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        home_blocks = np.repeat(
            np.minimum.reduceat(
                np.where(doc_ids == homes, blocks, self.blocks), starts
            ),
            sizes,
        )
        order = np.argsort(blocks)
        blocks, records = self._records(
            blocks[order],
            tags[order],
            homes[order] - self.first_doc,
            home_blocks[order],
        )
        return pa.table(
            {
                "block": blocks,
                "bucket": pa.repeat(anchor_messages["bucket"][0], len(blocks)),
                "records": records,
            }
        )

    def _cut(self, passages: pa.Table, home_messages: pa.Table) -> pa.Table:
        contents = Ragged.from_arrow(passages["content"])
        buckets, tags, homes, home_blocks = self._fields(home_messages, "bucket", 3)
        rows, starts, ends, keys = self._anchors(contents)
        home_idx = (
            pc.index_in(keys, pa.array(buckets * self.keys_per_bucket + tags))
            .fill_null(-1)
            .to_numpy()
        )
        rows, starts, ends, home_idx = (
            values[home_idx >= 0] for values in (rows, starts, ends, home_idx)
        )
        homes = homes[home_idx] + self.first_doc
        home_blocks = home_blocks[home_idx]

        is_start = run_start_mask(rows, homes, home_blocks)
        is_start[1:] |= starts[1:] != ends[:-1]
        ranges = _extract_ranges(
            passages,
            contents,
            starts[is_start],
            ends[np.roll(is_start, -1)] + self.window - 1,
        )
        homes = homes[is_start]
        home_blocks = home_blocks[is_start]
        is_home = (ranges["doc_id"] == homes) & (
            passages["block"].to_numpy()[rows[is_start]] == home_blocks
        )
        return pa.table(
            ranges | {"home": homes, "home_block": home_blocks, "is_home": is_home}
        ).drop_columns("end")

    def _anchors(self, contents: Ragged) -> tuple[np.ndarray, ...]:
        """Return the passage index, range of window starts and key for each run of windows sharing an anchor."""
        results = [(np.empty(0, np.int64),) * 4]
        for batch in bounded_slices(contents.lengths, HASH_BATCH_SIZE):
            texts = contents[batch]
            base_offset = contents.offsets[batch.start]
            hashes = _substring_hashes(texts.values, self.anchor_bytes, self.seed)
            min_hashes = _sliding_minima(hashes, self.window - self.anchor_bytes + 1)
            is_start = run_start_mask(min_hashes)
            is_start[texts.offsets[:-1]] = True
            starts = np.flatnonzero(is_start)
            rows = texts.rows_at(starts)
            ends = np.minimum(
                np.append(starts[1:], len(min_hashes)),
                texts.offsets[rows + 1] - self.window + 1,
            )
            rows, starts, ends = (
                values[starts < ends] for values in (rows, starts, ends)
            )
            keys = _mix_bits(min_hashes[starts]) % np.uint64(
                self.blocks * self.keys_per_bucket
            )
            results.append(
                (
                    rows + batch.start,
                    starts + base_offset,
                    ends + base_offset,
                    keys.view(np.int64),
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    @property
    def _widths(self) -> list[int]:
        return [
            byte_width(self.keys_per_bucket - 1),
            self.doc_bytes,
            byte_width(self.blocks),
        ]

    def _records(
        self, receivers: np.ndarray, *fields: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct receivers and one packed binary of records for each. ``receivers`` must be sorted."""
        records = np.hstack(
            [pack_uints(values, width) for values, width in zip(fields, self._widths)]
        )
        starts, sizes = find_runs(receivers)
        packed = Ragged(records.ravel(), lengths_to_offsets(sizes) * records.shape[1])
        return receivers[starts], packed.to_binary().cast(pa.binary())

    def _fields(
        self, messages: pa.Table, sender_col: str, num_fields: int
    ) -> list[np.ndarray]:
        """Unpack messages into the sender and field values of each record."""
        offsets = lengths_to_offsets(self._widths[:num_fields])
        packed = Ragged.from_arrow(messages["records"])
        senders = np.repeat(
            messages[sender_col].to_numpy(), packed.lengths // offsets[-1]
        )
        return [
            senders,
            *map(
                unpack, np.hsplit(packed.values.reshape(-1, offsets[-1]), offsets[1:-1])
            ),
        ]


def _match_in_shards(routed: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Match passages in one shard per home block. Hot homes with over a block of text get their own salted shards."""
    hot_homes = (
        routed.groupBy("home_block", "home")
        .agg(F.ceil(F.sum(F.length("content")) / block_bytes).alias("salts"))
        .filter("salts > 1")
    )
    num_salts = coalesce("salts", lit(1))
    row_salt = array(pmod(xxhash64("start", "doc_id"), num_salts))
    return (
        join_lookup(routed, checkpoint(hot_homes), ["home_block", "home"])
        .withColumn(
            "salt",
            explode(
                when(col("is_home"), sequence(lit(0), num_salts - 1)).otherwise(
                    row_salt
                )
            ),
        )
        .withColumn(
            "shard", xxhash64("home_block", "salt", when(num_salts > 1, col("home")))
        )
        .select("shard", "doc_id", "start", "content", "home", "is_home")
        .groupBy("shard")
        .applyInArrow(lambda shard: _match_shard(shard, window), MATCH_RESULT_SCHEMA)
    )


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the home passages in bounded batches and match the other passages with those homes against them."""
    shard = shard.sort_by("home")
    indexed = shard.filter(shard["is_home"])
    streamed = shard.filter(pc.invert(shard["is_home"]))
    references = Ragged.from_arrow(indexed["content"])
    queries = Ragged.from_arrow(streamed["content"])
    ref_ids = indexed["doc_id"].to_numpy()
    homes = streamed["home"].to_numpy()
    query_ids = streamed["doc_id"].to_numpy()

    is_duplicate = np.zeros(len(queries.values), bool)
    is_unresolved = np.ones(len(queries.values), bool)
    is_unresolved[
        concat_ranges(
            queries.offsets[1:] - window + 1, np.full(len(queries), window - 1)
        )
    ] = False
    for ref_batch in bounded_slices(references.lengths, INDEX_BYTES):
        index = RunLengthIndex(references[ref_batch], window)
        first = np.searchsorted(homes, ref_ids[ref_batch][0])
        last = np.searchsorted(homes, ref_ids[ref_batch][-1], "right")
        for query_batch in bounded_slices(
            queries.lengths[first:last], STREAMED_AT_ONCE
        ):
            rows = slice(first + query_batch.start, first + query_batch.stop)
            lengths, pointers = index.matching_statistics(queries[rows])
            starts, ends = find_true_runs(lengths == window)
            is_earlier = (
                ref_ids[ref_batch][index.passages_at(pointers[starts])]
                < query_ids[rows][queries[rows].rows_at(starts)]
            )
            matched = concat_ranges(queries.offsets[rows.start] + starts, ends - starts)
            is_unresolved[matched], is_duplicate[matched] = False, np.repeat(
                is_earlier, ends - starts
            )

    def mask_to_spans(window_mask: np.ndarray, with_content: bool) -> pa.Table:
        starts, ends = find_true_runs(window_mask)
        return pa.table(
            _extract_ranges(streamed, queries, starts, ends + window - 1, with_content)
        )

    return pa.concat_tables(
        [mask_to_spans(is_duplicate, False), mask_to_spans(is_unresolved, True)]
    )


def _extract_ranges(
    passages: pa.Table,
    contents: Ragged,
    starts: np.ndarray,
    ends: np.ndarray,
    with_content: bool = True,
) -> dict[str, np.ndarray | pa.Array]:
    """Extract ranges of the concatenated ``contents`` as columns, converting offsets to document positions."""
    rows = contents.rows_at(starts)
    lengths = ends - starts
    positions = passages["start"].to_numpy()[rows] + starts - contents.offsets[rows]
    content = pa.nulls(len(rows), pa.binary())
    if with_content:
        content = (
            Ragged(
                contents.values[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
            )
            .to_binary()
            .cast(pa.binary())
        )
    return {
        "doc_id": passages["doc_id"].to_numpy()[rows],
        "start": positions,
        "end": positions + lengths,
        "content": content,
    }


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    word_bytes = min(length, 8)
    raw_words = np.ndarray(
        len(data) - word_bytes + 1, "<u8", np.pad(data, (0, 8)), strides=1
    )
    words = _mix_bits(raw_words << np.uint64(64 - 8 * word_bytes))
    offsets = sorted({*range(0, length - word_bytes, word_bytes), length - word_bytes})
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset, multiplier in zip(offsets, random_odd_multipliers(seed, len(offsets))):
        hashes += words[offset : offset + len(hashes)] * multiplier
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value in place."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per ``doc_id`` and ``origin``, sorted and relative to the text's start."""
    origin = shiftleft(shiftright("start", POSITION_BITS), POSITION_BITS)
    window_spec = Window.partitionBy("doc_id", "origin").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumns(
            {
                "origin": origin,
                "start": col("start") - origin,
                "end": col("end") - origin,
            }
        )
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("doc_id", "origin", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "origin")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _content_outside_spans() -> Column:
    """Return the bytes of ``content`` outside the ``removed`` spans. Casts between binary and string are lossless."""

    def slice_content(start: Column, end: Column) -> Column:
        return substring(
            "content", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    starts = concat(array(lit(0)), col("removed.end"))
    ends = concat(col("removed.start"), array(F.length("content")))
    return concat_ws("", zip_with(starts, ends, slice_content)).cast("binary")
