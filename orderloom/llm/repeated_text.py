"""Exact substring deduplication across a corpus, using sharded suffix arrays.

The suffix array of a corpus does not fit on one machine, so its sliding windows are partitioned
such that equal windows always land in the same shard. A window's *anchor* is its minimizer: the
minimum hash of its substrings of some shorter length, which depends only on the window's bytes.
Consecutive windows with the same anchor form a *segment*, identified by the ``piece`` column. Only
segments whose anchor recurs can contain a repeat. These are deduplicated and sharded by anchor, and
each shard's suffix array and longest common prefix (LCP) array identify the repeated windows.

Boilerplate causes skew, as many distinct segments share one hot anchor. These segments are split
recursively with longer anchors that distinguish their contexts, until the anchor is the whole
window. This keeps every shard small. A segment already seen in its batch is a known duplicate and
skips the joins, and spans from each recursive call are merged before use, so a common passage
produces few rows per text.

Word windows go through the same pipeline in the same jobs: a segment's *unit* indicates whether its
symbols are bytes or words. Offsets, sizes and spans are measured in bytes for both.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from orderloom.llm.arrays import (
    run_start_mask,
    uint64_windows,
    concat_ranges,
    mix64,
    rolling_hashes,
    rolling_min,
)
from orderloom.llm.steps import map_batches, store, store_narrow_table
from orderloom.llm.suffix_arrays import (
    lcp_array,
    two_stage_suffix_array,
    word_suffix_array,
)
from orderloom.llm.words import WHITE_SPACE, split_words, text_bytes, word_hashes

_SHARD_BYTES = 256 * 1024
_CHUNK_WINDOWS = 32 * 1024
_SEGMENT_WINDOWS = 1024
# Each recursion level divides the slack (window length minus anchor length) by this factor.
_SLACK_REDUCTION = 20
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_BYTES, _WORDS = range(2)
_WORD_BYTE_MASK = bytes(code not in WHITE_SPACE for code in range(256))


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 1024,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``length`` UTF-8 bytes.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Returns each row's id, ``n_bytes``, the sorted maximal ``removed`` byte
    spans, and the ``kept`` bytes. A span may split a multibyte character. Other columns are ignored.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows
    count as repeats. Each id must identify a single text; rows with a null id count as occurrences
    but are unchanged. ``crowd`` is the number of segments above which a hot anchor is split, and
    does not affect the result.

    If ``words`` is set, an extra ``passages`` column holds the maximal byte spans covered by
    repeated sequences of that many words, ignoring whitespace differences and ASCII case. Words are
    compared by 64-bit hash. Passages are only reported and do not affect ``kept``.
    """
    if words is not None and words < 2:
        raise ValueError("A passage has at least two words.")
    texts = docs.select(
        col(id_column).alias("id"),
        coalesce(text_column, lit("")).cast("binary").alias("bytes"),
    )
    lengths = [length] if words is None else [length, words]
    span_columns = ["removed", "passages"][: len(lengths)]
    input_df = texts.withColumns({"copies": lit(1), "unit": lit(None).cast("int")})
    spans = _repeated_spans(input_df, lengths, [n * 3 // 4 for n in lengths], crowd)
    span = struct("start", "end")
    span_aggs = [
        sort_array(collect_list(when(col("unit") == unit, span))).alias(name)
        for unit, name in enumerate(span_columns)
    ]
    spans_by_doc = _merge_spans(spans).groupBy("id").agg(*span_aggs)
    # Force a sort-merge join: span lists grow with the corpus, and their size on disk is a poor
    # estimate of their size in memory.
    joined = texts.join(store_narrow_table(spans_by_doc).hint("merge"), "id", "left")
    joined = joined.withColumns(
        {name: coalesce(name, array().cast(_SPANS_TYPE)) for name in span_columns}
    )
    schema = f"id {dict(texts.dtypes)['id']}, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    if words is not None:
        schema += f", passages {_SPANS_TYPE}"
    return map_batches(joined, _remove_spans, schema).withColumnRenamed("id", id_column)


def _repeated_spans(
    texts: DataFrame, lengths: list[int], slacks: list[int], crowd: int
) -> DataFrame:
    """Return spans (id, unit, start, end) covering exactly the repeated windows in ``texts``.

    ``texts`` has columns (id, bytes, copies, unit). Each unit has its own window length and slack;
    its anchor length is their difference. A text with a null unit is searched in every unit.
    """
    occurrences = _segment_occurrences(texts, lengths, slacks)
    candidates = _filter_shared_anchors(occurrences.filter("copies > 0"), slacks, crowd)
    segments = _distinct_segments(texts, candidates)
    unit_sizes = (
        segments.groupBy("crowded", "unit").agg(F.sum("size").alias("size")).collect()
    )

    max_unit_bytes = max((row.size for row in unit_sizes if not row.crowded), default=0)
    shard_id = pmod("anchor", lit(max_unit_bytes // _SHARD_BYTES + 1))
    spans = (
        segments.filter(~col("crowded"))
        .select("unit", shard_id.alias("shard"), "piece", "bytes", "copies")
        .groupBy("unit", "shard")
        .applyInArrow(
            lambda shard: _repeats_in_shard(shard, lengths),
            "id binary, start bigint, end bigint",
        )
    )
    if any(row.crowded for row in unit_sizes):
        skewed = segments.filter("crowded").selectExpr(
            "piece as id", "bytes", "copies", "unit"
        )
        subspans = _repeated_spans(
            skewed, lengths, [slack // _SLACK_REDUCTION for slack in slacks], crowd
        )
        spans = spans.union(_merge_spans(subspans).drop("unit"))

    shifted_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    matched = candidates.join(spans.withColumnRenamed("id", "piece"), "piece")
    duplicates = occurrences.filter("copies = 0").selectExpr(
        "id", "unit", "offset", "offset + size"
    )
    return matched.select("id", "unit", *shifted_bounds).union(duplicates)


def _segment_occurrences(
    texts: DataFrame, lengths: list[int], slacks: list[int]
) -> DataFrame:
    """Return the location of every segment occurrence, without its text.

    Segments are identified by a digest seeded with their unit. A segment's first occurrence in a
    batch carries the total ``copies`` for that batch, and later occurrences have 0.
    """
    schema = (
        f"id {dict(texts.dtypes)['id']}, unit int, offset bigint, size bigint, anchor bigint, "
        "piece binary, copies bigint, periodic boolean"
    )
    return store(
        map_batches(
            texts, partial(_find_segments, lengths=lengths, slacks=slacks), schema
        )
    )


def _filter_shared_anchors(
    occurrences: DataFrame, slacks: list[int], crowd: int
) -> DataFrame:
    """Keep occurrences whose anchor recurs, flagging hot anchors as ``crowded``."""
    anchors = (
        occurrences.groupBy("anchor", "unit")
        .agg(
            ((F.sum("copies") > 1) | bool_or("periodic")).alias("recurs"),
            ((count("*") > crowd) & (get(lit(slacks), "unit") > 0)).alias("crowded"),
        )
        .filter("recurs")
        .drop("recurs")
    )
    return store(
        occurrences.drop("periodic").join(
            store_narrow_table(anchors), ["anchor", "unit"]
        )
    )


def _tokenise(texts: pa.Array, unit: int) -> tuple[np.ndarray, np.ndarray, Callable]:
    """Return text boundaries, symbols (bytes or word hashes) and a symbol-to-byte span mapper."""
    bounds, data = text_bytes(texts)
    if unit == _BYTES:
        return bounds, data, lambda starts, ends: (starts, ends)
    words = split_words(texts, WHITE_SPACE)

    def to_byte_spans(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_bounds = text_bytes(words.values)[0]
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_WORD_BYTE_MASK), bool)
        )
        return positions[word_bounds[starts]], positions[word_bounds[ends] - 1] + 1

    return words.offsets.to_numpy(), word_hashes(words.values), to_byte_spans


def _find_segments(
    batch: pa.RecordBatch, lengths: list[int], slacks: list[int]
) -> Iterator[dict]:
    for unit, (length, slack) in enumerate(zip(lengths, slacks)):
        unit_batch = batch.filter(pc.equal(batch["unit"], unit).fill_null(True))
        yield from _find_unit_segments(unit_batch, unit, length, slack)


def _find_unit_segments(
    batch: pa.RecordBatch, unit: int, length: int, slack: int
) -> Iterator[dict]:
    symbol_bounds, symbols, to_byte_spans = _tokenise(batch["bytes"], unit)
    chunk_segments = [
        _segment_chunk(symbols, symbol_bounds, chunk_start, length, slack)
        for chunk_start in range(0, len(symbols) - length + 1, _CHUNK_WINDOWS)
    ]
    if not chunk_segments:
        return
    starts, ends, anchors, is_periodic = map(np.concatenate, zip(*chunk_segments))
    starts, ends = to_byte_spans(starts, ends)
    bounds, data = text_bytes(batch["bytes"])
    rows = np.searchsorted(bounds, starts, "right") - 1
    view = memoryview(data)
    digests = [
        xxh3_128_digest(view[a:b], unit) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    segment_ids = pa.array(digests, pa.binary())
    segment_codes = segment_ids.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(segment_codes, return_index=True)[1]
    copies = np.zeros(len(segment_ids), np.int64)
    np.add.at(copies, first_indices[segment_codes], batch["copies"].to_numpy()[rows])
    yield {
        "id": batch["id"].take(rows),
        "unit": np.full(len(rows), unit, np.int32),
        "offset": starts - bounds[rows],
        "size": ends - starts,
        "anchor": anchors.view(np.int64),
        "piece": segment_ids,
        "copies": copies,
        "periodic": is_periodic,
    }


def _segment_chunk(
    data: np.ndarray, bounds: np.ndarray, chunk_start: int, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Segment a cache-sized chunk of windows; return starts, ends, anchors and periodic flags."""
    chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1]
    block_size = min(length - slack, 8 // chunk.itemsize)
    blocks = uint64_windows(chunk.view(np.uint8))[:: chunk.itemsize][
        : len(chunk) - block_size + 1
    ]
    blocks = blocks & np.uint64(256 ** (block_size * chunk.itemsize) - 1)
    hashes = rolling_hashes(mix64(blocks), length - slack, block_size)
    anchors = rolling_min(hashes, slack + 1)
    num_windows = len(anchors)

    is_start = run_start_mask(anchors)
    text_bounds = np.concatenate([bounds, bounds - length + 1]) - chunk_start
    is_start[text_bounds[(text_bounds >= 0) & (text_bounds < num_windows)]] = True
    starts = np.flatnonzero(is_start)
    num_splits = (np.diff(starts, append=num_windows) - 1) // _SEGMENT_WINDOWS + 1
    starts = np.repeat(starts, num_splits) + _SEGMENT_WINDOWS * concat_ranges(
        0, num_splits
    )
    last_windows = np.append(starts[1:], num_windows) - 1

    # A segment can repeat internally only if its anchor leaves the window and an equal hash
    # replaces it.
    anchor_exits = np.flatnonzero(hashes[:num_windows] == anchors)
    is_periodic = np.searchsorted(anchor_exits, starts) < np.searchsorted(
        anchor_exits, last_windows
    )

    abs_starts = chunk_start + starts
    abs_ends = chunk_start + last_windows + length
    within_text = abs_ends <= bounds[np.searchsorted(bounds, abs_starts, "right")]
    return tuple(
        column[within_text]
        for column in (abs_starts, abs_ends, anchors[starts], is_periodic)
    )


def _distinct_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Deduplicate segments, returning each with its total count and the bytes of one occurrence."""
    group_keys = ["anchor", "unit", "piece", "size", "crowded"]
    segments_by_text = (
        occurrences.groupBy(group_keys)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("id", "offset")).alias("source"),
        )
        .groupBy("source.id")
        .agg(
            collect_list(struct(*group_keys, "copies", "source.offset")).alias("wanted")
        )
    )

    def extract_bytes(batch: pa.RecordBatch) -> Iterator[dict]:
        bounds, data = text_bytes(batch["bytes"])
        segments = batch["wanted"].flatten()
        raw = data.tobytes()
        rows = batch["wanted"].value_parent_indices().to_numpy()
        starts = bounds[rows] + segments.field("offset").to_numpy()
        ends = starts + segments.field("size").to_numpy()
        slices = pa.array(
            [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )
        yield {name: segments.field(name) for name in [*group_keys, "copies"]} | {
            "bytes": slices
        }

    schema = "anchor long, unit int, piece binary, size long, crowded boolean, copies long, bytes binary"
    return store(
        map_batches(
            texts.join(segments_by_text, "id").select("bytes", "wanted"),
            extract_bytes,
            schema,
        )
    )


def _repeats_in_shard(shard: pa.Table, lengths: list[int]) -> pa.Table:
    """Return the maximal byte spans covered by repeated windows in each segment of a shard."""
    unit = shard["unit"][0].as_py()
    length = lengths[unit]
    bounds, symbols, to_byte_spans = _tokenise(shard["bytes"].combine_chunks(), unit)
    if unit == _WORDS:
        word_ids = np.unique(symbols, return_inverse=True)[1]
        symbols = word_ids.astype(np.int32)
        suffixes = word_suffix_array(np.append(word_ids, -1))
    else:
        suffixes = two_stage_suffix_array(symbols)
    window_ids = np.cumsum(lcp_array(symbols, suffixes) < length)

    # Exclude suffixes whose window would extend into the next segment.
    counts = np.repeat(shard["copies"].to_numpy(), np.diff(bounds))
    counts[concat_ranges(bounds[1:] - length + 1, np.full(len(shard), length - 1))] = 0
    counts = counts[suffixes]
    totals = np.bincount(window_ids, counts)
    repeat_starts = np.sort(suffixes[(counts > 0) & (totals[window_ids] > 1)])

    rows = np.searchsorted(bounds, repeat_starts, "right") - 1
    starts, ends = to_byte_spans(repeat_starts, repeat_starts + length)
    is_span_start = (starts > np.roll(ends, 1)) | run_start_mask(rows)
    is_span_end = np.roll(is_span_start, -1)
    rows = rows[is_span_start]
    segment_offsets, _ = to_byte_spans(bounds[rows], bounds[rows + 1])
    return pa.table(
        {
            "id": shard["piece"].take(rows),
            "start": starts[is_span_start] - segment_offsets,
            "end": ends[is_span_end] - segment_offsets,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into maximal spans (id, unit, start, end)."""
    window_spec = Window.partitionBy("id", "unit").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("id")
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("id", "unit", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[dict]:
    texts = batch["bytes"].to_pylist()
    cleaned_texts = []
    for text, spans in zip(texts, batch["removed"].to_pylist()):
        bounds = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
    passages = (
        {"passages": batch["passages"]} if "passages" in batch.column_names else {}
    )
    yield {
        "id": batch["id"],
        "n_bytes": pa.array(map(len, texts), pa.int64()),
        "removed": batch["removed"],
        "kept": pa.array(cleaned_texts, pa.binary()),
        **passages,
    }
