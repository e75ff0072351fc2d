"""Winnowing (Schleimer et al., SIGMOD 2003) to filter out text that cannot be a duplicate.

A window's anchor is its n-gram with the minimum hash. Identical windows have the same anchor at
the same offset, so a window is unique if its anchor is not selected anywhere else. Adjacent windows
usually share an anchor; the span that they cover together is called the anchor's phrase.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm import arrays
from marketlens.llm.bundles import Records, cogroup_repeated_records, unbundle
from marketlens.sources.scratch import Scratch

_RECORD_FIELDS = {"start": "int", "length": "short", "lead": "short"}
_WINDOWS_PER_BATCH = 1 << 15
_LOW_BITS_MASK = np.uint64((1 << 20) - 1)
_AVG_WORD_BYTES = 5
# Tasks also hold the source texts in memory, so count each text byte as this many records.
_RECORDS_PER_TEXT_BYTE = 1 / 20


@dataclass(frozen=True)
class AnchorConfig:
    """Winnowing settings: ``window`` and ``gram`` sizes in units, and the word hash ``salt``."""

    unit: Literal["byte", "word"]
    window: int
    gram: int
    salt: int = 0

    def __post_init__(self):
        if not 1 <= self.gram <= self.window <= 10_000:
            raise ValueError(
                "an anchor must fit in its window, of at most 10,000 units"
            )

    @property
    def anchors_per_byte(self) -> float:
        per_unit = 2 / (self.window - self.gram + 2)
        return per_unit / _AVG_WORD_BYTES if self.unit == "word" else per_unit


def find_shared_phrases(
    texts: DataFrame, config: AnchorConfig, scratch: Scratch
) -> DataFrame:
    """Return the phrases whose anchor is selected more than once, covering all duplicate windows.

    ``texts`` must be a materialized table with a unique ``id`` and a ``text``. The output replaces
    ``text`` with ``phrase`` (bytes), ``start`` (the phrase's offset in units), ``anchor`` (the
    anchor hash) and ``lead`` (the anchor's offset within the phrase, in units).
    """
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, phrase binary, start int, anchor long, lead short"
    return map_shared_phrases(
        texts, config, lambda phrases: phrases.drop_columns("count"), schema, scratch
    )


def map_shared_phrases(
    texts: DataFrame,
    config: AnchorConfig,
    transform_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``transform_fn`` to the shared phrases within the tasks that extract them.

    Each call receives all phrases for a subset of the texts, with the columns described in
    :func:`find_shared_phrases` plus ``count``, the number of times the anchor was selected.
    """
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    cogrouped = cogroup_repeated_records(
        texts.select("id", "text"),
        partial(_extract_anchor_records, config),
        _RECORD_FIELDS,
        total_bytes * max(config.anchors_per_byte, _RECORDS_PER_TEXT_BYTE),
        texts,
        scratch,
    )

    def process_bucket(bundles: pa.Table, owners: pa.Table) -> pa.Table:
        return transform_fn(_extract_phrases(config, unbundle(bundles), owners))

    return cogrouped.applyInArrow(process_bucket, schema)


def _extract_anchor_records(
    config: AnchorConfig, batch: pa.RecordBatch
) -> Iterator[Records]:
    for row_slice in arrays.iter_text_slices(batch["text"]):
        ids = batch["id"][row_slice].to_numpy()
        units, bounds, hash_grams = _split_into_units(config, batch["text"][row_slice])
        for base in range(0, len(units) - config.window + 1, _WINDOWS_PER_BATCH):
            chunk = units[base : base + _WINDOWS_PER_BATCH + config.window - 1]
            hashes = hash_grams(chunk, config.gram)
            anchor_idx, first, last = _winnow(hashes, config.window - config.gram + 1)
            text_idx = np.searchsorted(bounds, base + anchor_idx, "right") - 1
            start = np.maximum(base + first, bounds[text_idx])
            length = (
                np.minimum(base + last + config.window, bounds[text_idx + 1]) - start
            )
            has_full_window = length >= config.window
            yield {
                "key": hashes[anchor_idx[has_full_window]].view(np.int64),
                "owner": ids[text_idx[has_full_window]],
                "start": (start - bounds[text_idx])[has_full_window].astype(np.int32),
                "length": length[has_full_window].astype(np.int16),
                "lead": (base + anchor_idx - start)[has_full_window].astype(np.int16),
            }


def _split_into_units(
    config: AnchorConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, Callable]:
    """Return the concatenated units, the offset of each text and the n-gram hash function."""
    if config.unit == "byte":
        return *arrays.get_text_buffers(texts), arrays.byte_gram_hashes
    words = arrays.split_words(texts)
    return arrays.hash_words(words, config.salt), words.bounds, arrays.gram_hashes


def _winnow(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of each sliding-window minimum, and the first and last window it covers."""
    minima = (hashes | _LOW_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    for step in arrays.doubling_steps(1, width):
        minima = np.minimum(minima[:-step], minima[step:])
    first = arrays.find_run_starts(minima)
    anchor_idx = (~minima[first] & _LOW_BITS_MASK).astype(np.int64)
    return anchor_idx, first, np.append(first[1:], len(minima)) - 1


def _extract_phrases(
    config: AnchorConfig, records: Records, owners: pa.Table
) -> pa.Table:
    owners = owners.filter(pc.is_in(owners["id"], pa.array(records["owner"])))
    owner_idx = pc.index_in(records["owner"], owners["id"]).to_numpy()
    texts = owners["text"].combine_chunks()
    if config.unit == "byte":
        data, bounds = arrays.get_text_buffers(texts)
        starts = bounds[owner_idx] + records["start"]
        ends = starts + records["length"]
    else:
        words = arrays.split_words(texts)
        first_word = words.bounds[owner_idx] + records["start"]
        last_word = first_word + records["length"] - 1
        data, starts, ends = words.data, words.starts[first_word], words.ends[last_word]
    content = data.tobytes()
    phrases = [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    passthrough = owners.drop_columns(["text", "bucket"]).take(owner_idx)
    return pa.table(
        dict(zip(passthrough.column_names, passthrough.columns))
        | {
            "phrase": pa.array(phrases, pa.binary()),
            "start": records["start"],
            "anchor": records["key"],
            "lead": records["lead"],
            "count": records["count"],
        }
    )
