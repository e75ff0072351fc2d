"""Document quality filtering with interpretable rules learned from labelled documents."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from marketlens.llm import arrays, documents
from marketlens.llm.decision_list import Rule, first_matching_rule, learn_rules

_REPEAT_WINDOW = 5
# Byte values counted by each statistic. 0x80 to 0xBF are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, b" \t\n\v\f\r"
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)

# Ratio features for the rules, as (numerator, denominator). A ratio is 0 if its denominator is 0.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


@dataclass(frozen=True)
class BaseQualityChecks:
    """Fixed thresholds for the word count and the percentage of words in repeated 5-grams."""

    min_words: int = 10
    max_repeat_percent: int = 20


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> list[Rule]:
    """Learn rules that reject documents labelled ``quality`` 0, using up to ``sample_size`` ids.

    Labels with no matching document are ignored. Returns no rules unless both classes are present.
    """
    sample = _with_features(
        documents.sample_labelled_documents(docs, labels, "quality", sample_size)
    )
    examples = sample.select("doc_id", "row.label", *FEATURES).distinct().toArrow()
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    features = {name: examples[name].to_numpy().astype(float) for name in FEATURES}
    return learn_rules(features, ~examples["label"].to_numpy())


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    base_checks: BaseQualityChecks = BaseQualityChecks(),
) -> DataFrame:
    """Append the ``STATISTICS``, ``base_failed``, the first matching ``rule``, and ``kept``.

    Null and empty texts have no words and fail the base checks. Each row is evaluated
    independently, regardless of its id or length.
    Existing columns with an output name are replaced. Empty input produces empty output.
    """
    output_cols = (*STATISTICS, "base_failed", "rule", "kept")
    return documents.unwrap_rows(
        _apply_quality_checks(docs, rules, base_checks),
        **{name: name for name in output_cols},
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    base_checks: BaseQualityChecks = BaseQualityChecks(),
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, with their original columns."""
    return _apply_quality_checks(docs, rules, base_checks).where("kept").select("row.*")


def _apply_quality_checks(
    docs: DataFrame, rules: Sequence[Rule], base_checks: BaseQualityChecks
) -> DataFrame:
    is_repetitive = f"100 * n_repeat_words > {base_checks.max_repeat_percent} * n_words"
    base_failed = f"n_words < {base_checks.min_words} OR {is_repetitive}"
    return (
        _with_features(docs)
        .selectExpr(
            "*",
            f"{base_failed} AS base_failed",
            f"{first_matching_rule(rules)} AS rule",
        )
        .selectExpr("*", "NOT base_failed AND rule IS NULL AS kept")
    )


def _with_features(docs: DataFrame) -> DataFrame:
    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_statistics(texts[chunk])
                for chunk in arrays.iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so a downstream filter on the result does not evaluate it twice.
    counts = compute_stats.asNondeterministic()("text").alias("counts")
    stats_df = (
        documents.wrap_rows(docs)
        .select("row", "doc_id", counts)
        .select("*", "counts.*")
    )
    ratios = (
        f"{num} / greatest({denom}, 1) AS {name}"
        for name, (num, denom) in _RATIOS.items()
    )
    return stats_df.selectExpr("*", *ratios)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = arrays.get_text_buffers(texts)
    contents = [data[start:end] for start, end in pairwise(offsets)]
    histograms = np.array([np.bincount(content, minlength=256) for content in contents])
    lines_by_doc = [
        list(filter(bytes.strip, content.tobytes().split(b"\n")))
        for content in contents
    ]
    words = arrays.split_words(texts)
    hashes = arrays.hash_words(words)
    n_words = np.diff(words.bounds)
    row_ids = np.repeat(np.arange(len(texts)), n_words)
    is_first = ~pd.Index(arrays.salt_by_owner(hashes, row_ids)).duplicated()
    counts = {
        "n_words": n_words,
        **{
            name: histograms[:, list(values)].sum(axis=1)
            for name, values in _COUNTED_BYTES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": np.bincount(
            row_ids[_repeated_word_mask(hashes, row_ids)], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(row_ids[is_first], minlength=len(texts)),
    }
    return pa.record_batch(counts).to_struct_array()


def _repeated_word_mask(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within the same text."""
    ngrams = arrays.gram_hashes(hashes, _REPEAT_WINDOW)
    starts = np.flatnonzero(row_ids[: len(ngrams)] == row_ids[_REPEAT_WINDOW - 1 :])
    is_repeated = pd.Index(
        arrays.salt_by_owner(ngrams[starts], row_ids[starts])
    ).duplicated(keep=False)
    mask = np.zeros(len(hashes), bool)
    mask[starts[is_repeated, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
