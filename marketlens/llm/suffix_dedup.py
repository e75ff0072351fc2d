"""Exact substring deduplication across documents, using a suffix array built with Spark.

Sorting one suffix per byte would shuffle a hundred times the corpus size. Instead, following
recursive prefix-free parsing (Oliva et al., DCC 2023), texts are split into overlapping,
content-defined phrases, the distinct phrases are split again, and the suffix array is built over
the resulting dictionary. A passage therefore has one entry regardless of how many documents contain
it. Suffixes whose anchors prove them unique are never sorted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from marketlens.llm import arrays
from marketlens.llm.documents import (
    ID_SORT_KEY,
    deduplicate_texts,
    unwrap_with_fields,
    wrap_rows,
)
from marketlens.llm.phrase_dictionary import to_entries, parse_phrases, whole_anchors
from marketlens.llm.prefix_doubling import find_tied_suffixes
from marketlens.llm.spans import SPAN_ARRAY_TYPE, Spans, remove_byte_ranges
from marketlens.operators.keyed import aggregate, join_lookup_table, shared
from marketlens.sources.scratch import Scratch, write_temp_table

_RESULT_SCHEMA = (
    f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPAN_ARRAY_TYPE}"
)


def remove_duplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Appends ``kept_bytes``, ``n_bytes``, ``n_removed`` and the merged ``removed_spans`` as byte
    offsets into the UTF-8 text. A span may split a character, so ``kept_bytes`` is binary.

    Rows with the same id, including duplicate rows, are not deduplicated against each other, and
    null ids sort last. Texts shorter than ``length`` bytes, including null and empty ones, are
    unchanged. Long texts are processed in full.
    Existing columns with an output name are replaced. Empty input produces empty output.
    """
    gram_sizes = ((length + 1) // 2, length - length // 8)
    with Scratch(docs.sparkSession, "suffixes") as scratch:
        distinct = scratch.save(deduplicate_texts(docs))
        texts = distinct.selectExpr("*", f"{ID_SORT_KEY} AS first_id")
        keys = scratch.save(texts.select("text_id", "first_id", "digest", "copies"))
        coarse = parse_phrases(to_entries(texts), length, gram_sizes[0], scratch)
        scratch.drop(distinct)
        fine = parse_phrases(coarse.entries, length, gram_sizes[1], scratch)
        spans = coarse.seen.union(fine.seen).union(
            _find_duplicate_spans(fine.entries, length, scratch)
        )
        spans_by_text = aggregate(
            spans, ["text_id"], spans="collect_list(struct(start, end))"
        )
        affected = keys.join(spans_by_text, "text_id", "left").filter(
            "copies > 1 OR spans IS NOT NULL"
        )
        spans_by_digest = write_temp_table(
            affected.select("digest", "first_id", "spans"), "seen-strings"
        )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = arrays.iter_text_slices(texts)
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk]) for chunk in chunks]
        )

    spans = expr(
        f"IF(first_id < {ID_SORT_KEY} AND octet_length(text) >= {length},"
        " array(struct(0 AS start, octet_length(text) AS end)), spans)"
    )
    return unwrap_with_fields(
        wrap_rows(docs, spans_by_digest), remove_spans("text", spans)
    )


def _find_duplicate_spans(
    entries: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Return the spans whose substrings share a suffix array rank with an earlier document's.

    Every substring of an entry covers its anchor, so the duplicated ones form a single span.
    """
    texts = entries.select("id", "text", "anchor", "count", "copies")
    ties = find_tied_suffixes(texts, length, scratch, closed_groups=whole_anchors)
    ties = shared(ties.join(entries.select("id", "first_id"), "id"))
    earliest = aggregate(ties, ["rank"], origin="min(first_id)")
    duplicates = join_lookup_table(ties, earliest, ["rank"], "inner").filter(
        "origin < first_id"
    )
    entry_spans = aggregate(
        duplicates, ["id"], low="min(position)", high=f"max(position) + {length}"
    )
    occurrences = entries.join(entry_spans, "id").selectExpr(
        "text_id", "low", "high", "explode(starts) start"
    )
    return occurrences.selectExpr(
        "text_id", "start + low AS start", "start + high AS end"
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.StructArray:
    (_, offsets), spans = arrays.get_text_buffers(texts), Spans.merged(span_lists)
    text_starts = offsets[spans.rows]
    fields = {
        "kept_bytes": remove_byte_ranges(
            texts, text_starts + spans.starts, text_starts + spans.ends
        ),
        "n_bytes": np.diff(offsets),
        "n_removed": spans.totals(len(texts)),
        "removed_spans": spans.as_lists(len(texts)),
    }
    return pa.record_batch(fields).to_struct_array()
