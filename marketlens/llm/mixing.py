"""Mix data sources to target weights using a low-discrepancy schedule, in pure Spark SQL.

Slot i is assigned to the source whose share of the unit interval contains the fractional part of
i times the golden ratio, so any contiguous range of slots approximates the target proportions.
Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
A source's r-th block fills its r-th slot.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.literals import double
from marketlens.llm.documents import TEXT_OR_EMPTY, WORD_PATTERN
from marketlens.operators.keyed import aggregate, join_lookup_table, shared
from marketlens.sources.scratch import write_temp_table

_GOLDEN_RATIO_CONJUGATE = "0.618033988749894848"
# Approximate number of slots or documents per window partition.
_BAND_SIZE = 1024
# Non-null join key that sorts like the source, with nulls last.
_SOURCE_KEY = "coalesce('+' || source, '-')"
_ROW_KEY = f"xxhash64(doc_id, {_SOURCE_KEY}, text, text IS NULL)"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings.

    The mix holds ``budget`` times the corpus word count, using no word over ``max_epochs`` times.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The output tables of a mix. Sizes are in words.

    ``sources``: one row per ``source``, with its ``weight``, ``source_size`` and ``target``.
    ``documents``: one row per input row, with its ``doc_id``, ``source_no`` and ``size``. The key
    is ``doc_id``, ``row_key`` and ``twin``, a sequence number that distinguishes duplicate rows.
    ``schedule``: the mix, with its order given by ``slot`` and ``offset``. Each row covers
    ``length`` words of a document, beginning at word ``start``, in a given ``epoch``.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source, count of words ``taken`` and ``first_slot``."""
        doc_columns = self.documents.columns
        combined = self.documents.unionByName(self.schedule, allowMissingColumns=True)
        doc_usage = aggregate(
            combined,
            doc_columns,
            taken="coalesce(sum(length), 0)",
            first_slot="min(slot)",
        )
        return join_lookup_table(doc_usage, self.sources, ["source_no"]).select(
            *doc_columns,
            "source",
            "weight",
            "source_size",
            "target",
            "taken",
            "first_slot",
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    weights = f"array({', '.join(map(double, cycle))})"
    source_index = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    sources = docs.select("source").distinct()
    return sources.selectExpr(
        "source", f"{weights}[({source_index}) % {len(cycle)}] AS weight"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixResult:
    """Schedule the words of ``docs`` so each ``source`` contributes in proportion to ``weight``.

    If a source reaches its epoch limit, the shortfall is redistributed to the others by weight.
    Each source then meets its target to the nearest word. Null is treated as a regular source, and
    a source without a weight contributes nothing. Null and empty texts have size 0 and are not
    scheduled; long texts span several blocks. Every row counts as a document, regardless of id.
    The result is independent of row order and partitioning. Other columns are ignored, and empty
    input produces an empty mix.
    """
    documents = write_temp_table(_with_word_counts(docs), "document-sizes")
    sources = write_temp_table(
        _allocate_budget(documents, weights, config), "mix-sources"
    )
    docs_with_source = join_lookup_table(documents, sources, ["source_key"])
    doc_columns = ("doc_id", "row_key", "twin", "source_no", "size")

    slot_count, source_count = sources.selectExpr(
        "coalesce(sum(blocks), 0)", "count(*)"
    ).first()
    slots = _assign_slots(sources, slot_count, source_count)
    # A source can end up a few slots short, in which case its last blocks are appended to the mix.
    overflow_slot = f"{slot_count} + (blocks - 1 - rank) * {source_count} + source_no"
    schedule = _pieces(docs_with_source, config).join(
        slots, ["source_no", "rank"], "left"
    )
    return MixResult(
        sources.select("source_no", "source", "weight", "source_size", "target"),
        docs_with_source.select(*doc_columns),
        schedule.selectExpr(
            f"coalesce(slot, {overflow_slot}) AS slot",
            "offset",
            *doc_columns,
            "epoch",
            "start",
            "length",
        ),
    )


def get_mixed_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return whole rows of ``docs`` in mix order, once for each epoch that includes them.

    An epoch includes a document if it schedules at least half of its words. Rows with the same id,
    source and text are returned as copies of one of them. All columns are preserved, regardless
    of name.
    """
    group_keys = ["doc_id", "row_key", "twin", "epoch", "size"]
    schedule = mix_sources(docs, weights, config).schedule
    first_position = f"min(slot * {config.block_words} + offset)"
    selected = aggregate(
        schedule, group_keys, taken="sum(length)", place=first_position
    ).filter("2 * taken >= size")
    rows = docs.selectExpr(
        f"struct(doc_id, {_ROW_KEY} AS row_key) AS key", "struct(*) AS row"
    )
    positions = selected.selectExpr("struct(doc_id, row_key) AS key", "place")
    mixed = (
        aggregate(rows, ["key"], row="any_value(row)")
        .join(positions, "key")
        .drop("key")
    )
    return write_temp_table(mixed, "mixed-documents").orderBy("place").select("row.*")


def _with_word_counts(docs: DataFrame) -> DataFrame:
    rows = docs.selectExpr(
        "doc_id",
        f"{_ROW_KEY} AS row_key",
        f"{_SOURCE_KEY} AS source_key",
        f"bigint(regexp_count({TEXT_OR_EMPTY}, {WORD_PATTERN})) AS size",
    )
    duplicate_counts = aggregate(rows, rows.columns, twins="count(*)")
    return duplicate_counts.selectExpr(
        *rows.columns, "explode(sequence(1, twins)) AS twin"
    )


def _allocate_budget(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by water-filling. The unpartitioned windows hold one row per source.

    Sources are ordered by how soon they reach their cap. Capping each prefix of that order gives a
    candidate level, in words per unit of weight, for the rest. The true level is their maximum.
    """
    sizes = aggregate(
        documents, ["source_key"], source_size="sum(size)", row_count="count(*)"
    )
    input_weights = weights.selectExpr(
        f"{_SOURCE_KEY} AS source_key", "double(weight) AS weight"
    )
    max_weights = aggregate(input_weights, ["source_key"], weight="max(weight)")
    weighted = sizes.join(max_weights, "source_key", "left")
    cap = f"{config.max_epochs} * source_size"
    order = f"ORDER BY try_divide({cap}, weight) NULLS LAST, source_key ROWS BETWEEN"
    capped_words = (
        f"coalesce(sum({cap}) OVER ({order} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    remaining_budget = (
        f"{double(config.budget)} * sum(source_size) OVER () - {capped_words}"
    )
    reverse_order = (
        f"ORDER BY try_divide({cap}, weight) DESC NULLS FIRST, source_key DESC"
    )
    level = f"try_divide({remaining_budget}, sum(weight) OVER ({reverse_order}))"
    return (
        weighted.withColumn("weight", expr("greatest(weight, 0D)"))
        .selectExpr("*", f"{level} AS level")
        .selectExpr(
            "* EXCEPT (level)",
            "IF(source_key = '-', NULL, substr(source_key, 2)) AS source",
            "row_number() OVER (ORDER BY source_key) - 1 AS source_no",
            f"least({cap}, weight * coalesce(max(level) OVER (), 0D)) AS target",
        )
        .selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr("*", f"ceil(quota / {config.block_words}) AS blocks")
    )


def _assign_slots(sources: DataFrame, slot_count: int, bin_count: int) -> DataFrame:
    """Return each ``slot`` with its source and its ``rank`` among that source's slots.

    Points are matched to intervals with a binned range join, using as many bins as sources.
    """
    bin_width = max(math.ceil(slot_count / max(bin_count, 1)), 1)
    intervals = (
        sources.filter("blocks > 0")
        .selectExpr(
            "source_no", "blocks", "sum(blocks) OVER (ORDER BY source_no) AS high"
        )
        .selectExpr("source_no", "high - blocks AS low", "high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width})) AS cell",
        )
    )
    fraction = f"CAST(CAST(id AS DECIMAL(18)) * {_GOLDEN_RATIO_CONJUGATE} % 1 AS DECIMAL(18, 18))"
    points = (
        sources.sparkSession.range(slot_count)
        .selectExpr("id AS slot", f"bigint({fraction} * {slot_count}) AS point")
        .selectExpr("*", f"point DIV {bin_width} AS cell")
    )
    slots = (
        join_lookup_table(points, intervals, ["cell"], "inner")
        .filter("low <= point AND point < high")
        .selectExpr(
            "slot", "source_no", f"slot DIV {_BAND_SIZE * max(bin_count, 1)} AS band"
        )
    )
    return _with_offsets(slots, "slot", "1").selectExpr(
        "slot", "source_no", "before AS rank"
    )


def _pieces(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled documents at block boundaries, up to the source's quota."""
    block_size = config.block_words
    epoch_docs = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .selectExpr("*", f"xxhash64(row_key, twin, epoch, {config.seed}) AS draw")
        .selectExpr(
            "*", f"struct(epoch, pmod(draw, ceil(row_count / {_BAND_SIZE}))) AS band"
        )
    )
    return (
        _with_offsets(epoch_docs, "draw, doc_id, row_key, twin", "size")
        .filter("before < quota")
        .selectExpr("*", "least(before + size, quota) AS through")
        .selectExpr(
            "*",
            f"explode(sequence(before DIV {block_size}, (through - 1) DIV {block_size})) rank",
        )
        .selectExpr("*", f"greatest(before, rank * {block_size}) AS place")
        .selectExpr(
            "*",
            "place - before AS start",
            f"place % {block_size} AS offset",
            f"least(through, (rank + 1) * {block_size}) - place AS length",
        )
    )


def _with_offsets(rows: DataFrame, order_by: str, amount: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each source.

    Rows are ordered by ``band`` and then ``order_by``. Each band is sorted separately, so a large
    source is spread across many tasks.
    """
    rows = shared(rows)
    band_offsets = aggregate(
        rows, ["source_no", "band"], total=f"sum({amount})"
    ).selectExpr(
        "source_no",
        "band",
        "sum(total) OVER (PARTITION BY source_no ORDER BY band) - total AS base",
    )
    local_offset = f"sum({amount}) OVER (PARTITION BY source_no, band ORDER BY {order_by}) - {amount}"
    return rows.join(band_offsets, ["source_no", "band"]).selectExpr(
        "*", f"base + {local_offset} AS before"
    )
