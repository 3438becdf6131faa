"""Count tokens per section or field from a single encoding of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the counts would not add up to what a model
sees. Instead, the character spans of the document's tokens are interval-joined to its sections. Both are sorted and
belong to the same row, so the join is a binary search within the encoding task and tokens are never shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.llm.kernels.arrays import (
    flatten_strings,
    list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_batches,
    to_offsets,
)
from milepost.llm.kernels.byte_level import (
    SLICE_BYTES,
    TextEncoder,
    load_library_encoder,
)
from milepost.llm.kernels.memory import releasing_memory

ALLOCATION_RULES = ("largest_overlap", "first", "last", "proportional")

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_unassigned bigint,"
    " sections array<struct<name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>>"
)

Spans = tuple[np.ndarray, np.ndarray]


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of ``fields`` and one section per field. Nulls are treated as empty strings."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    starts = accumulate(
        (F.length(value) + len(separator) for value in values), initial=F.lit(0)
    )
    sections = [
        F.struct(
            F.lit(field).alias("name"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
        )
        for field, value, start in zip(fields, values, starts)
    ]
    return F.concat_ws(separator, *values), F.array(*sections)


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts per section. Sections must be sorted and disjoint."""
    (token_starts, token_ends), (starts, ends) = tokens, sections
    first = np.searchsorted(token_ends, starts, "right")
    stop = np.where(ends > starts, np.searchsorted(token_starts, ends), first)
    first_inside = np.minimum(np.searchsorted(token_starts, starts), stop)
    stop_inside = np.clip(
        np.searchsorted(token_ends, ends, "right"), first_inside, stop
    )

    # Pair each section with the tokens that cross its start or end boundary.
    crossing_counts = np.stack(
        [first_inside - first, stop - stop_inside], axis=1
    ).ravel()
    token = concat_ranges(
        np.stack([first, stop_inside], axis=1).ravel(), crossing_counts
    )
    section = parent_indices(crossing_counts) // 2
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    order = np.lexsort(
        [section, {"first": section, "last": -section}.get(rule, -overlap), token]
    )
    section = section[order]
    overlap = overlap[order]
    group_offsets = run_offsets(token[order])
    if rule == "proportional":
        shares = overlap / np.repeat(
            np.add.reduceat(overlap, group_offsets[:-1]), np.diff(group_offsets)
        )
    else:
        shares = np.bincount(group_offsets[:-1], minlength=len(section))
    n_tokens = stop_inside - first_inside + np.bincount(section, shares, len(starts))
    return n_tokens.astype(np.float64), np.bincount(section, minlength=len(starts))


def _line_sections(
    line_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, Spans, np.ndarray]:
    bounds = np.union1d(line_ends, text_offsets)
    names = pa.array(["body", "lead"]).take(
        np.isin(bounds[:-1], text_offsets).view(np.int8)
    )
    return names, (bounds[:-1], bounds[1:]), np.searchsorted(bounds, text_offsets)


def _normalize_sections(
    sections: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, Spans, np.ndarray]:
    """Sort sections by start offset, clip them to their text and trim any overlap with earlier sections."""
    counts = sections.value_lengths().fill_null(0).to_numpy()
    row_idx = parent_indices(counts)
    names, *bounds = sections.flatten().flatten()
    lengths = np.diff(text_offsets)[row_idx]
    starts, ends = (
        np.clip(bound.fill_null(0).to_numpy(), 0, lengths) + text_offsets[row_idx]
        for bound in bounds
    )
    order = np.lexsort([starts, row_idx])
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    return names.take(order), (starts, ends), to_offsets(counts)


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: TextEncoder, rule: str
) -> pa.RecordBatch:
    data, byte_offsets = flatten_strings(batch["text"])
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
    text_offsets = byte_to_char[byte_offsets].astype(np.int64)

    ids, id_offsets = encoder.encode(batch["text"])
    byte_bounds = to_offsets(np.diff(flatten_strings(encoder.tokens)[1])[ids])
    # A token covering part of a character spans the whole character, matching the tokenizers library's offsets.
    char_bounds = byte_to_char[byte_bounds].astype(np.int64)
    tokens = char_bounds[:-1], (char_bounds + ~is_char_start[byte_bounds])[1:]

    if "sections" in batch.column_names:
        names, spans, offsets = _normalize_sections(batch["sections"], text_offsets)
    else:
        names, spans, offsets = _line_sections(
            byte_to_char[np.flatnonzero(data == ord("\n")) + 1], text_offsets
        )
    shares, n_crossing = allocate_tokens(tokens, spans, rule)
    row_idx = parent_indices(np.diff(offsets))
    n_tokens = np.diff(id_offsets)
    sections = pa.StructArray.from_arrays(
        [
            names,
            *(bound - text_offsets[row_idx] for bound in spans),
            shares,
            n_crossing,
        ],
        ["name", "start", "end", "n_tokens", "n_crossing"],
    )
    n_unassigned = n_tokens - np.rint(np.bincount(row_idx, shares, len(batch))).astype(
        np.int64
    )
    columns = [batch["doc_id"], n_tokens, n_unassigned, list_array(sections, offsets)]
    return pa.record_batch(
        columns, names=["doc_id", "n_tokens", "n_unassigned", "sections"]
    )


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "largest_overlap",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count each document's tokens and allocate them to its sections.

    ``sections`` is an array of ``(name, start, end)`` in character offsets, end exclusive. By default each line,
    including its line break, is a section; the first is named ``lead`` and the rest ``body``. ``rule`` determines
    where a token that overlaps several sections is counted: in the one with the ``largest_overlap`` (ties go to
    the earlier section), in the ``first`` or ``last``, or in all of them in ``proportional`` shares.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_unassigned`` (tokens that overlap no section) and
    ``sections``, each with its ``n_tokens`` and ``n_crossing`` (tokens that cross its boundaries). Section counts
    and unassigned tokens sum to the total.

    Null text is treated as empty, long texts are not truncated, and null or duplicate ids pass through. A null
    sections array is treated as empty and a null offset as 0. Sections are clipped to the text, and overlapping
    characters belong to the section that starts first.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    encoder = corpus.broadcast_model(
        docs.sparkSession, load_library_encoder(tokenizer_path)
    )

    @releasing_memory
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_tokens(batch, encoder.value, rule)
            for batch in split_batches(batches, SLICE_BYTES)
        )

    section_cols = (
        [] if sections is None else [sections.cast(_SECTIONS_TYPE).alias("sections")]
    )
    return corpus.select_texts(docs, *section_cols).mapInArrow(
        count_batches, _COUNTS_SCHEMA
    )


def sum_tokens_by_section(token_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_tokens`` by section ``name``."""
    totals = (F.sum(name).alias(name) for name in ("n_tokens", "n_crossing"))
    return (
        token_counts.select(F.inline("sections"))
        .groupBy("name")
        .agg(F.count("*").alias("n_sections"), *totals)
    )
