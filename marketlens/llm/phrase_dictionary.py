"""Build the dictionary of phrases whose suffixes need to be sorted.

A phrase that occurs in an earlier document is a full duplicate, and is represented by its earliest
occurrence from then on. If all phrases of an anchor are equal, that occurrence has nothing else to
match and is entirely new. The remaining phrases are the dictionary entries. Both rules hold for any
subset of the phrases, so they are applied once before the shuffle and again per batch after it, and
no task needs to load a whole group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm import arrays
from marketlens.llm.anchors import AnchorConfig, map_shared_phrases
from marketlens.llm.bundles import HOT_KEY_MARKER
from marketlens.llm.spans import Spans
from marketlens.sources.scratch import Scratch

# A row represents ``copies`` of its anchor's ``count`` phrases. A null text marks a duplicate span.
_PHRASE_SCHEMA = (
    "text_id long, starts array<int>, length int,"
    " first_id long, text binary, anchor long, count short, copies long"
)
# Co-locate the phrases of a rare anchor; partition those of a hot anchor by text to avoid skew.
_PARTITION_KEY = f"CASE WHEN text IS NULL THEN text_id WHEN count < {HOT_KEY_MARKER} THEN anchor ELSE xxhash64(text) END"


class ParseResult(NamedTuple):
    """Known duplicate spans (``seen``) and the dictionary ``entries`` that may contain more.

    Each entry has a unique ``id`` and a ``text``, which occurs at each offset in ``starts`` within
    the source text ``text_id``. ``first_id`` is the first document with that source text.
    """

    seen: DataFrame
    entries: DataFrame


def to_entries(texts_df: DataFrame) -> DataFrame:
    """Convert full texts, with their ``text_id`` and ``first_id``, to the entry schema."""
    return texts_df.selectExpr(
        "text_id AS id", "text_id", "array(0) AS starts", "first_id", "text"
    )


def parse_phrases(
    entries: DataFrame, length: int, gram_size: int, scratch: Scratch
) -> ParseResult:
    """Split materialized entries into phrases: runs of ``length``-byte windows sharing an anchor."""
    with Scratch(entries.sparkSession, "parse") as parse_scratch:
        anchor_config = AnchorConfig("byte", length, gram_size)
        texts_df = entries.select("id", "text_id", "starts", "first_id", "text")
        phrases_df = scratch.save(
            map_shared_phrases(
                texts_df, anchor_config, _locate_phrases, _PHRASE_SCHEMA, parse_scratch
            )
        )
    partitioned_df = phrases_df.selectExpr(
        "*", f"{_PARTITION_KEY} AS route"
    ).repartition("route")
    sorted_df = partitioned_df.sortWithinPartitions("route").drop("route")
    deduplicated_df = sorted_df.mapInArrow(_deduplicate_batches, _PHRASE_SCHEMA)
    parsed_df = scratch.save(
        deduplicated_df.selectExpr("monotonically_increasing_id() AS id", "*")
    )
    scratch.drop(phrases_df)
    duplicates_df = parsed_df.where("first_id IS NULL").selectExpr(
        "*", "explode(starts) AS start"
    )
    return ParseResult(
        duplicates_df.selectExpr("text_id", "start", "start + length AS end"),
        parsed_df.where("first_id IS NOT NULL"),
    )


def whole_anchors(entries: pa.RecordBatch) -> np.ndarray:
    """Return a positive group id per entry if the batch has all entries of its anchor, else 0."""
    anchor_codes, _ = pd.factorize(entries["anchor"].to_numpy())
    count = entries["count"].to_numpy()
    copies = entries["copies"].to_numpy()
    is_complete = (count < HOT_KEY_MARKER) & (
        np.bincount(anchor_codes, copies)[anchor_codes] == count
    )
    return np.where(is_complete, anchor_codes + 1, 0)


def _locate_phrases(phrases: pa.Table) -> pa.Table:
    """Map new phrases to their offsets in the source texts and deduplicate them locally."""
    starts = phrases["starts"].combine_chunks()
    row_indices = pc.list_parent_indices(starts).to_numpy()
    absolute_starts = (
        starts.flatten().to_numpy() + phrases["start"].to_numpy()[row_indices]
    )
    columns = {
        "text_id": phrases["text_id"],
        "starts": arrays.to_list_array(
            arrays.find_run_starts(row_indices), absolute_starts
        ),
        "length": pc.binary_length(phrases["phrase"]),
        "first_id": phrases["first_id"],
        "text": phrases["phrase"],
        "anchor": phrases["anchor"],
        "count": phrases["count"],
        "copies": np.ones(len(phrases), np.int64),
    }
    return _deduplicate_phrases(pa.table(columns))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        yield from _deduplicate_phrases(
            pa.table(batch.filter(batch["text"].is_valid()))
        ).to_batches()


def _deduplicate_phrases(phrases: pa.Table) -> pa.Table:
    """Return the duplicate spans found, plus the remaining phrases that may still match another."""
    encoded = phrases["text"].combine_chunks().dictionary_encode()
    phrase_codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    first_id, count, copies = (
        phrases[name].to_numpy() for name in ("first_id", "count", "copies")
    )
    min_first_ids = np.full(num_distinct, np.iinfo(np.int64).max)
    np.minimum.at(min_first_ids, phrase_codes, first_id)
    is_duplicate = first_id > min_first_ids[phrase_codes]
    may_match = (count == HOT_KEY_MARKER) | (
        np.bincount(phrase_codes, copies)[phrase_codes] < count
    )

    earliest_rows = np.empty(num_distinct, np.int64)
    merged_copies = copies.copy()
    earliest_rows[phrase_codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    np.add.at(
        merged_copies, earliest_rows[phrase_codes[is_duplicate]], copies[is_duplicate]
    )
    phrases = _with_columns(phrases, copies=merged_copies)
    is_candidate = may_match & ~is_duplicate
    tables = [
        _entries(phrases.filter(is_candidate), phrase_codes[is_candidate]),
        _merge_covered_spans(phrases.filter(is_duplicate)),
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _entries(phrases: pa.Table, phrase_codes: np.ndarray) -> pa.Table:
    """Aggregate to one row per source text and distinct phrase, sorted by anchor."""
    text_ids = phrases["text_id"].to_numpy()
    order = np.lexsort((text_ids, phrase_codes, phrases["anchor"].to_numpy()))
    group_starts = arrays.find_run_starts(phrase_codes[order], text_ids[order])
    starts = phrases["starts"].take(order).combine_chunks()
    return _with_columns(
        phrases.take(order[group_starts]),
        starts=arrays.to_list_array(
            starts.offsets.to_numpy()[group_starts], starts.flatten()
        ),
        copies=np.add.reduceat(phrases["copies"].to_numpy()[order], group_starts),
    )


def _merge_covered_spans(phrases: pa.Table) -> pa.Table:
    """Return one row per maximal span of a text covered by the phrases."""
    start_lists = phrases["starts"].combine_chunks()
    row_indices = pc.list_parent_indices(start_lists).to_numpy()
    starts = start_lists.flatten().to_numpy()
    text_codes, text_ids = pd.factorize(phrases["text_id"].to_numpy())
    spans = Spans.covering(
        text_codes[row_indices],
        starts,
        starts + phrases["length"].to_numpy()[row_indices],
    )
    return pa.table(
        {
            "text_id": text_ids[spans.rows],
            "starts": arrays.to_list_array(np.arange(len(spans.starts)), spans.starts),
            "length": spans.ends - spans.starts,
        }
    )


def _with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
