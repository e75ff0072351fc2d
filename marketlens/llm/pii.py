"""PII detection by bootstrapped contextual extraction (Agichtein and Gravano, 2000), in Spark SQL.

Values matched by the rule-based detectors are the seeds. The words around each mention of an
identifier-like token form its context patterns, such as ``reach me at X``. Confidence propagates
over the bipartite graph of patterns and values: a pattern is scored from its values, and a value
from its trusted patterns. Values accepted in one pass support new patterns in the next, until the
scores converge.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlens.functions.literals import double, string
from marketlens.llm import array_sql, documents, pii_rules
from marketlens.llm.array_sql import let, prefix_scan
from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.sources.scratch import Scratch, write_temp_table

DISCOVERED_KIND = "identifier"

# A token with a digit or an at sign, whose parts may be joined by dots, hyphens and slashes.
_CANDIDATE_PATTERN = r"(?<![\p{L}\p{N}_@./-])(?=[\p{L}_./-]*+[0-9@])[\p{L}\p{N}_@]++(?:[./-][\p{L}\p{N}_@]++)*+"
_CONTEXT_CHARACTERS = 48
# Marks the mention in a pattern. Context words are lowercased, so they cannot collide with it.
_VALUE_PLACEHOLDER = "X"
# Matches include any punctuation between the word and the mention, as in ``password = "``.
_WORD_BEFORE_PATTERN = string(r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++[^\p{L}\p{N}]*+$")
_TWO_WORDS_BEFORE_PATTERN = string(
    r"(?<![\p{L}\p{N}])(?:[\p{L}\p{N}]++[^\p{L}\p{N}]*+){2}$"
)
_WORD_AFTER_PATTERN = string(r"^[^\p{L}\p{N}]*+[\p{L}\p{N}]++")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limits for bootstrapping from the seeds.

    A pattern's confidence is the mean confidence of its distinct values, smoothed with one extra
    zero-confidence value. The pattern is trusted if this is at least ``pattern_confidence``. A
    value is accepted if the noisy-OR of its best preceding and best following trusted patterns is
    at least ``value_confidence``. ``shortest`` is the minimum length of a candidate token, in
    characters. Iteration runs to convergence unless ``passes`` sets a maximum. Value confidence is
    quantized to an integer from 0 to ``steps``, so sums are exact regardless of aggregation order.

    An accepted value is tagged as an identifier in texts where it occurs with a trusted pattern,
    and in all texts once that holds for at least ``witnesses`` distinct texts. This prevents a
    single unusual context from causing a value such as a date to be redacted everywhere.
    """

    passes: int | None = None
    pattern_confidence: float = 0.7
    value_confidence: float = 0.8
    shortest: int = 6
    steps: int = 1000
    witnesses: int = 3

    def __post_init__(self):
        if self.steps < 1 or (self.passes is not None and self.passes < 1):
            raise ValueError("bootstrapping needs a step of confidence and a pass")


def with_pii_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` array of PII matches with ``kind``, ``start`` and ``end`` in code points.

    Rule-based spans come first, grouped by kind. Discovered spans follow with the kind
    ``identifier`` and never overlap the rule-based ones. Null and empty texts have no spans, and
    long texts are not truncated. Document IDs are ignored, and duplicate rows do not increase a
    pattern's support. An existing ``spans`` column is replaced. Empty input yields empty output.
    """
    return documents.unwrap_rows(_with_spans(docs, config), spans="spans")


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace the spans from :func:`with_pii_spans` in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """
    gap_text = array_sql.between("pieces", "reached[at]", "span.start")
    redacted = (
        "array_join(transform(ordered, (span, at) ->"
        f" IF(span.start < reached[at], '', {gap_text} || '[' || upper(span.kind) || ']')), '')"
        " || substr(text, element_at(reached, -1) + 1)"
    )
    redacted = let("reached", _running_max_end("ordered"), redacted)
    redacted = let("ordered", _sort_by_start("spans"), redacted)
    redacted = let("pieces", array_sql.split_into_chunks("text"), redacted)
    text_expr = f"IF(size(spans) = 0, text, {redacted})"
    return documents.unwrap_rows(_with_spans(docs, config), text=text_expr)


class ConfidenceScores(NamedTuple):
    """Scores for accepted non-seed values and for trusted patterns with any non-seed value."""

    values: DataFrame
    patterns: DataFrame


def score_graph(
    edges: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> ConfidenceScores:
    """Propagate confidence scores over the pattern-value graph to their least fixed point.

    ``edges`` must have the columns ``pattern``, ``value`` and ``is_seed``. Each pass is
    incremental: it visits only the edges of values whose confidence increased in the previous
    pass, and the edges of their patterns. Scores are quantized and never decrease, which
    guarantees termination.
    """

    def meets_threshold(score_expr: str, threshold: float) -> str:
        return f"round({score_expr}, 9) >= {double(threshold)}"

    max_level = config.steps
    confidence = f"support / ({max_level} * (size + 1))"
    is_trusted = meets_threshold(confidence, config.pattern_confidence)
    graph, patterns = _prune_graph(edges, config, scratch)
    noisy_or = "1 - (1 - coalesce(max(before), 0)) * (1 - coalesce(max(after), 0))"
    level = f"IF({meets_threshold(noisy_or, config.value_confidence)}, round(({noisy_or}) * {max_level}, 6), 0)"
    values = None
    for iteration in count(1):
        updated_patterns = patterns.filter(f"is_raised AND {is_trusted}")
        new_scores = join_lookup_table(
            graph, updated_patterns, ["pattern"], "inner"
        ).selectExpr(
            "value",
            f"IF(endswith(pattern, '{_VALUE_PLACEHOLDER}'), {confidence}, NULL) AS before",
            f"IF(startswith(pattern, '{_VALUE_PLACEHOLDER}'), {confidence}, NULL) AS after",
            "0L AS level",
        )
        merged = aggregate(
            (
                new_scores
                if values is None
                else new_scores.union(values.select(new_scores.columns))
            ),
            ["value"],
            before="max(before)",
            after="max(after)",
            level=f"floor({level})",
            gain=f"floor({level}) - max(level)",
        )
        previous, values = values, scratch.save(merged)
        if previous is not None:
            scratch.drop(previous)
        updated_values = values.filter("gain > 0").select("value", "gain")
        if iteration == config.passes or updated_values.isEmpty():
            break
        support_deltas = join_lookup_table(
            graph, updated_values, ["value"], "inner"
        ).selectExpr("pattern", "0L", "gain", "true")
        merged = aggregate(
            patterns.withColumn("is_raised", lit(False)).union(support_deltas),
            ["pattern"],
            size="sum(size)",
            support="sum(support)",
            is_raised="any(is_raised)",
        )
        previous = patterns
        patterns = scratch.save(merged)
        scratch.drop(previous)
    return ConfidenceScores(
        values.filter("level > 0").selectExpr(
            "value", f"level / {max_level} AS confidence"
        ),
        patterns.filter(is_trusted).selectExpr(
            "pattern", f"{confidence} AS confidence"
        ),
    )


def _prune_graph(
    edges: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return edges that can still affect scores, and their patterns' ``size`` and seed ``support``.

    Seed edges are dropped because seed scores are constant. Patterns with too few values to ever
    be trusted are also dropped: with n values, confidence is at most n / (n + 1).
    """
    seeds = aggregate(edges.filter("is_seed"), ["value"], level=f"{config.steps}L")
    distinct_edges = (
        edges.filter("pattern IS NOT NULL").select("pattern", "value").distinct()
    )
    labeled_edges = scratch.save(join_lookup_table(distinct_edges, seeds, ["value"]))
    pattern_stats = aggregate(
        labeled_edges, ["pattern"], size="count(*)", support="coalesce(sum(level), 0)"
    )
    may_be_trusted = (
        f"round(size / (size + 1), 9) >= {double(config.pattern_confidence)}"
    )
    is_active = f"support < size * {config.steps} AND {may_be_trusted}"
    patterns = scratch.save(
        pattern_stats.filter(is_active).withColumn("is_raised", lit(True))
    )
    candidate_edges = labeled_edges.filter("level IS NULL").drop("level")
    graph = scratch.save(
        join_lookup_table(
            candidate_edges, patterns.select("pattern"), ["pattern"], "semi"
        )
    )
    scratch.drop(labeled_edges)
    return graph, patterns


def _filter_accepted_mentions(
    mentions: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return the candidate mentions whose value is a seed or is accepted and confirmed by context.

    An accepted value is confirmed if it has a trusted pattern in the same text, or in at least
    ``config.witnesses`` distinct texts.
    """
    edges = mentions.selectExpr(
        "digest", "explode(patterns) AS pattern", "value", "is_seed"
    )
    scores = score_graph(edges, config, scratch)
    trusted_edges = join_lookup_table(
        edges, scores.patterns.select("pattern"), ["pattern"], "semi"
    )
    accepted_edges = join_lookup_table(
        trusted_edges, scores.values.select("value"), ["value"], "semi"
    )
    local_matches = scratch.save(accepted_edges.select("digest", "value").distinct())
    frequent_values = aggregate(local_matches, ["value"], n="count(*)").filter(
        f"n >= {config.witnesses}"
    )
    global_values = (
        frequent_values.drop("n")
        .union(mentions.filter("is_seed").select("value"))
        .distinct()
    )
    candidates = mentions.filter(f"kind = '{DISCOVERED_KIND}'")
    return join_lookup_table(
        candidates, local_matches, local_matches.columns, "semi"
    ).unionByName(join_lookup_table(candidates, global_values, ["value"], "semi"))


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    with Scratch(docs.sparkSession, "pii") as scratch:
        accepted = _filter_accepted_mentions(
            scratch.save(_extract_mentions(docs, config.shortest)), config, scratch
        )
        discovered = write_temp_table(
            aggregate(
                accepted,
                ["digest"],
                added="sort_array(collect_set(struct(kind, start, end)))",
            ),
            "identifiers",
        )
    span_projection = (
        "span -> struct(span.kind AS kind, span.start AS start, span.end AS end)"
    )
    base_spans = f"transform({pii_rules.find_base_spans('text')}, {span_projection})"
    return documents.wrap_rows(docs, discovered).selectExpr(
        "row", "text", f"concat({base_spans}, coalesce(added, array())) AS spans"
    )


def _extract_mentions(docs: DataFrame, min_length: int) -> DataFrame:
    """Extract each text's seeds and non-overlapping candidates, with their context ``patterns``."""
    tokens = pii_rules.find_pattern_spans("text", DISCOVERED_KIND, _CANDIDATE_PATTERN)
    candidates = f"filter({tokens}, span -> length(span.value) >= {min_length})"
    next_start = "coalesce(get(ordered, at + 1).start, span.end)"
    has_no_overlap = f"span.start >= reached[at] AND span.end <= {next_start}"
    left_context = array_sql.between(
        "pieces", f"greatest(span.start - {_CONTEXT_CHARACTERS}, 0)", "span.start"
    )
    right_context = array_sql.between(
        "pieces", "span.end", f"(span.end + {_CONTEXT_CHARACTERS})"
    )
    spans_with_context = (
        f"transform(filter(ordered, (span, at) -> span.kind != '{DISCOVERED_KIND}' OR {has_no_overlap}),"
        f" span -> struct(span AS span, {_normalize_context(left_context)} AS before, {_normalize_context(right_context)} AS after))"
    )
    spans_with_context = let("reached", _running_max_end("ordered"), spans_with_context)
    spans_with_context = let(
        "pieces", array_sql.split_into_chunks("text"), spans_with_context
    )
    sorted_spans = _sort_by_start(
        f"concat({pii_rules.find_base_spans('text')}, {candidates})"
    )
    mentions = (
        docs.filter(pii_rules.may_contain_identifier("text"))
        .selectExpr(f"{documents.TEXT_DIGEST} AS digest", "text")
        .selectExpr(
            "digest", f"inline({let('ordered', sorted_spans, spans_with_context)})"
        )
        .select("digest", "span.*", "before", "after")
    )
    patterns = (
        f"nullif(regexp_extract(before, {_WORD_BEFORE_PATTERN}, 0), '') || '{_VALUE_PLACEHOLDER}'",
        f"nullif(regexp_extract(before, {_TWO_WORDS_BEFORE_PATTERN}, 0), '') || '{_VALUE_PLACEHOLDER}'",
        f"'{_VALUE_PLACEHOLDER}' || nullif(regexp_extract(after, {_WORD_AFTER_PATTERN}, 0), '')",
    )
    return mentions.selectExpr(
        "* EXCEPT (before, after)",
        f"kind != '{DISCOVERED_KIND}' OR {pii_rules.is_base_value()} AS is_seed",
        f"array({', '.join(patterns)}) AS patterns",
    )


def _normalize_context(context: str) -> str:
    """Return SQL that lowercases ``context`` and collapses each whitespace run to one space."""
    return f"lower(regexp_replace({context}, {string(r'\s+')}, ' '))"


def _sort_by_start(spans: str) -> str:
    return f"array_sort({spans}, (one, other) -> one.start - other.start)"


def _running_max_end(spans: str) -> str:
    """Return SQL for the maximum ``end`` before each span, followed by the overall maximum."""
    return prefix_scan(f"array_prepend({spans}.end, 0)", "greatest({}, {})")
