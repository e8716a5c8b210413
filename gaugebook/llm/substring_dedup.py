"""Exact substring deduplication of a corpus, using suffix arrays over its UTF-8 bytes.

Building one global suffix array would shuffle many times the corpus size. Instead, the *windows* (all substrings of
the chosen length) are first partitioned so that identical windows end up in the same group:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter, fixed-length substrings. Adjacent windows
   usually share an anchor and form a *segment*. Segments whose anchor occurs once have no duplicates and are skipped.
2. The remaining segments are shuffled by anchor. ``bwt`` merges their transforms and finds the repeated intervals.
3. An anchor with too many segments for one task, e.g. from a common passage, is a skewed key (``crowded``). Its
   segments are processed recursively as a smaller corpus: deduplicated, then repartitioned using longer anchors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from gaugebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    mix64,
    slice_by_size,
    split_batches,
)
from gaugebook.llm.bwt import mark_repeated_windows
from gaugebook.llm.documents import digest_expr, join_texts, select_id_and_text
from gaugebook.llm.text_lookup import BloomFilterLookup
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import LookupTable, salted_join, repartition_by_key
from gaugebook.schemas import to_ddl
from gaugebook.scratch import checkpoint, checkpoint_and_measure

CROWDED_BYTES = 2**21
GROUP_BYTES = 2**18
MAX_WINDOW_BYTES = 2**15
WINDOWS_PER_SEGMENT = 2**10
_HASH_BYTES = 2**15
_BATCH_BYTES = 2**20
# For each segment of a text: its anchor, the offset of its first window, and whether the anchor recurs within it.
# The last element of ``bounds`` is the text's total window count.
_CUTS = {"anchors": "array<bigint>", "bounds": "array<int>", "recurs": "array<boolean>"}
_SEGMENTS = "anchor bigint, parent binary, offset int, copies bigint, text binary"


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    For each input row, returns ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, as ``start`` and exclusive
    ``stop``) and ``kept`` (the remaining bytes). A span may split a multi-byte character. All occurrences are removed,
    including overlapping ones and those within a single document. Matches never cross document boundaries.

    Null text is treated as empty. Every row counts as an occurrence regardless of its id, so duplicate rows also have
    their text removed. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"The length must lie between 1 and {MAX_WINDOW_BYTES} bytes")
    hashed_docs = select_id_and_text(docs).selectExpr(
        "doc_id", "binary(text) AS text", f"{digest_expr('text')} AS digest"
    )
    texts = hashed_docs.where(f"length(text) >= {length}").selectExpr(
        "digest", "text", "1L AS copies"
    )
    anchor_lengths = ((length + 1) // 2, length - length // 20, length, length)
    spans = aggregate(
        _merge_spans(_find_repeated_spans(texts, length, anchor_lengths)),
        ["digest"],
        spans="sort_array(collect_list(struct(start, stop)))",
    )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    joined_df = (
        BloomFilterLookup(spans, ["digest"])
        .join(hashed_docs, "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
    )
    n_bytes = expr("bigint(length(text)) AS n_bytes")
    return joined_df.select(
        "doc_id", n_bytes, "spans", remove_spans_udf("text", "spans").alias("kept")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return ``digest``, ``start`` and ``stop`` of possibly overlapping ranges that cover all repeated windows.

    Each row of ``texts`` represents ``copies`` occurrences. Once anchors span a whole window, segments with the same
    anchor are identical, so the next level has one text per anchor. That level has no skew, which ends the recursion.
    """
    anchor_length, *remaining_lengths = anchor_lengths

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            segment_columns = _split_into_segments(
                *flatten_bytes(batch["text"]), length, anchor_length
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "copies": batch["copies"]} | segment_columns
            )

    segmented_df = texts.select("digest", "copies", "text").mapInArrow(
        segment_batches, f"digest binary, copies bigint, {to_ddl(_CUTS)}"
    )
    candidates, has_skew = _find_candidate_segments(
        segmented_df, length, CROWDED_BYTES if remaining_lengths else None
    )

    def get_segments(condition: str) -> DataFrame:
        return join_texts(texts, candidates.where(condition)).mapInArrow(
            _extract_segments, _SEGMENTS
        )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spans_in_group(group, length) for group in _rebatch_by_anchor(batches)
        )

    partitioned_df = repartition_by_key(
        get_segments("NOT crowded"), "anchor"
    ).sortWithinPartitions("anchor")
    spans = partitioned_df.mapInArrow(find_spans, "digest binary, start int, stop int")
    if not has_skew:
        return spans
    skewed_df = checkpoint(
        get_segments("crowded").selectExpr(
            "* EXCEPT (anchor)", f"{digest_expr('text')} AS digest"
        )
    )
    span_lookup = LookupTable(
        _merge_spans(_find_repeated_spans(skewed_df, length, remaining_lengths)),
        ["digest"],
    )
    skewed_spans = span_lookup.join(skewed_df.select("digest", "parent", "offset"))
    return spans.union(
        skewed_spans.selectExpr("parent", "offset + start", "offset + stop")
    )


def _find_candidate_segments(
    segmented_df: DataFrame, length: int, skew_threshold_bytes: int | None
) -> tuple[DataFrame, bool]:
    """Return the segments whose anchor occurs more than once, and whether any anchor is skewed.

    Segments are collected into ``cuts`` per distinct text, with the skewed (``crowded``) ones in a separate row.
    """
    deduped_df = aggregate(
        segmented_df,
        ["digest"],
        copies="sum(copies)",
        **{name: f"first({name})" for name in _CUTS},
    )
    indexed_df = checkpoint(
        deduped_df.selectExpr("*", "monotonically_increasing_id() AS text_id")
    )
    segments = indexed_df.selectExpr(
        "*", "posexplode(anchors) AS (i, anchor)"
    ).selectExpr(
        "text_id",
        "anchor",
        "bounds[i] AS start",
        f"bounds[i + 1] - bounds[i] + {length - 1} AS size",
        "copies + int(recurs[i]) AS occurrences",
    )
    is_skewed = (
        f"sum(size) > {skew_threshold_bytes}" if skew_threshold_bytes else "false"
    )
    anchors = aggregate(
        segments,
        ["anchor"],
        n="count(*)",
        is_shared="sum(occurrences) > 1",
        crowded=is_skewed,
    )
    shared_anchors, metrics = checkpoint_and_measure(
        anchors.where("is_shared"), n_crowded="count_if(crowded)"
    )
    # The shared anchors grow with the corpus, so they are never broadcast.
    shared_segments = salted_join(
        segments.drop("occurrences"), shared_anchors, ["anchor"], sizes=shared_anchors
    ).repartition("text_id")
    candidates = aggregate(
        shared_segments,
        ["text_id", "crowded"],
        cuts="collect_list(struct(anchor, start, size))",
    )
    return (
        checkpoint(
            candidates.join(indexed_df.select("text_id", "digest", "copies"), "text_id")
        ),
        metrics.n_crowded > 0,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per digest. The number of spans per text is bounded by its length."""
    window_sql = (
        "PARTITION BY digest ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_run_starts = spans.selectExpr(
        "*",
        f"if(start <= max(stop) OVER ({window_sql} 1 PRECEDING), NULL, start) AS opens",
    )
    runs = with_run_starts.selectExpr(
        "digest", "stop", f"max(opens) OVER ({window_sql} CURRENT ROW) AS start"
    )
    return aggregate(runs, ["digest", "start"], stop="max(stop)")


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> dict[str, pa.Array]:
    """Compute the ``_CUTS`` columns for a batch of texts, each of which must be at least one window long.

    In periodic text, a window can repeat within its own segment. ``recurs`` flags this case: the anchor slides out of
    the start of one window but is still the anchor of the next.
    """
    chunk_results = []
    for chunk_start in range(0, len(data) - length + 1, _HASH_BYTES):
        base_offset = max(0, chunk_start - 1)
        hashes = _rolling_hashes(
            data[base_offset : chunk_start + _HASH_BYTES + length - 1], anchor_length
        )
        anchors = _rolling_minima(hashes, length - anchor_length + 1)
        is_new_anchor = changes(anchors)
        change_indices = np.flatnonzero(is_new_anchor)[chunk_start - base_offset :]
        recurring = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_new_anchor[1:]
        )
        chunk_results.append(
            (
                base_offset + change_indices,
                anchors[change_indices],
                base_offset + recurring,
            )
        )
    positions, anchors, recurring = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )

    window_stops = offsets[1:] - length + 1
    starts = np.sort(np.concatenate([positions, offsets[:-1]]))
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_segment = changes(starts) & (starts < window_stops[text_ids])
    starts, text_ids = starts[is_segment], text_ids[is_segment]
    stops = np.minimum(np.append(starts[1:], len(data)), window_stops[text_ids])

    n_parts = -(-(stops - starts) // WINDOWS_PER_SEGMENT)
    starts, stops, text_ids = (
        np.repeat(values, n_parts) for values in (starts, stops, text_ids)
    )
    starts += expand_ranges(np.zeros_like(n_parts), n_parts) * WINDOWS_PER_SEGMENT
    n_windows = np.minimum(stops - starts, WINDOWS_PER_SEGMENT)
    recurs = np.searchsorted(recurring, starts) < np.searchsorted(
        recurring, starts + n_windows - 1
    )
    list_offsets = np.searchsorted(starts, offsets)
    bounds = np.insert(
        starts - offsets[text_ids], list_offsets[1:], window_stops - offsets[:-1]
    )
    return {
        "anchors": to_list_array(
            anchors[np.searchsorted(positions, starts, "right") - 1].view(np.int64),
            list_offsets,
        ),
        "bounds": to_list_array(
            bounds.astype(np.int32), list_offsets + np.arange(len(list_offsets))
        ),
        "recurs": to_list_array(recurs, list_offsets),
    }


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] + np.uint64(step)) + hashes[step:]
    return mix64(hashes)


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to combine pairs of ranges, growing their length from 1 to ``width`` by doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``cuts`` into one row per segment, including the segment's bytes."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        segments = batch["cuts"].flatten()
        row_ids = batch["cuts"].value_parent_indices().to_numpy()
        starts = offsets[row_ids] + segments.field("start").to_numpy()
        sizes = segments.field("size").to_numpy()
        for chunk in slice_by_size(sizes, _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "anchor": segments.field("anchor")[chunk],
                    "parent": batch["digest"].take(row_ids[chunk]),
                    "offset": segments.field("start")[chunk],
                    "copies": batch["copies"].take(row_ids[chunk]),
                    "text": to_binary_array(
                        data[expand_ranges(starts[chunk], sizes[chunk])],
                        lengths_to_offsets(sizes[chunk]),
                    ),
                }
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into batches of about ``GROUP_BYTES``, keeping each anchor in one batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        anchor_offsets = np.append(
            np.flatnonzero(changes(batch["anchor"].to_numpy())), len(batch)
        )
        chunks = slice_by_size(
            np.diff(flatten_bytes(batch["text"])[1][anchor_offsets]), GROUP_BYTES
        )
        *complete, pending = (
            batch[anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]]
            for chunk in chunks
        )
        yield from complete
    if pending is not None:
        yield pending


def _find_spans_in_group(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return a span for each run of repeated windows in each segment, with offsets relative to the parent text."""
    encoded = segments["text"].dictionary_encode()
    (data, offsets), text_ids = (
        flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    is_repeated = mark_repeated_windows(
        data, offsets, np.bincount(text_ids, segments["copies"].to_numpy()), length
    )

    is_boundary = np.append(changes(is_repeated), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1][is_repeated[boundaries[:-1]]]
    run_stops = boundaries[1:][is_repeated[boundaries[:-1]]]
    run_offsets = np.searchsorted(run_starts, offsets)
    n_runs = np.diff(run_offsets)[text_ids]
    run_ids = expand_ranges(run_offsets[text_ids], n_runs)
    row_ids = offsets_to_segment_ids(lengths_to_offsets(n_runs))
    shift = (segments["offset"].to_numpy() - offsets[text_ids])[row_ids]
    return pa.record_batch(
        {
            "digest": segments["parent"].take(row_ids),
            "start": (run_starts[run_ids] + shift).astype(np.int32),
            "stop": (run_stops[run_ids] + shift + length - 1).astype(np.int32),
        }
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "stop")),
        len(text),
    ]
    return b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
