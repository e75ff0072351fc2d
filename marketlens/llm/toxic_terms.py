"""Train a toxicity lexicon from documents labelled as toxic or clean."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, expr, make_valid_utf8

from marketlens.functions.literals import double
from marketlens.llm.documents import TEXT_DIGEST
from marketlens.llm.lexicon import STEM_WILDCARD, Lexicon
from marketlens.llm.toxicity import (
    TOKEN_PATTERN,
    DEFAULT_MISSPELLING_WEIGHT,
    Term,
    ToxicityModel,
)
from marketlens.operators.keyed import (
    aggregate,
    add_optimiser_barrier,
    join_lookup_table,
)
from marketlens.sources.scratch import Scratch

# Expands each word into itself and its prefix stems of three to nine characters.
_CANDIDATE_TERMS_EXPR = (
    "explode(array_append(transform(filter(sequence(3, 9), n -> n < length(word)),"
    f" n -> left(word, n) || '{STEM_WILDCARD}'), word))"
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Learn the words and stems that predict the ``toxic`` label, and add any ``known_terms``.

    The model is fitted on at most ``sample_size`` distinct labelled texts. Word occurrences are
    deduplicated by label and adjacent words, so duplicate documents do not affect the result. The
    sample's vocabulary bounds the learned terms and the allowlist of harmless near matches. No
    terms are learned unless the sample has both toxic and clean examples.
    """

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        token_lists = (
            TOKEN_PATTERN.findall((text.as_py() or "").lower()) for text in texts
        )
        return pa.concat_arrays(
            [pa.array([tokens], pa.list_(pa.string())) for tokens in token_lists]
        )

    with Scratch(docs.sparkSession, "toxic-terms") as scratch:
        sample = _sample_distinct_examples(docs, labels, sample_size)
        words = tokenize(make_valid_utf8("text")).alias("words")
        examples = scratch.save(sample.select("label", words))
        occurrences = _extract_word_occurrences(examples).drop("text").distinct()
        word_counts = scratch.save(
            aggregate(occurrences, ["word"], toxic="count_if(label)", total="count(*)")
        )
        rarities = _find_significant_terms(examples, word_counts, scratch)
        rarities |= {term.lower(): Term().rarity for term in known_terms}
        return _build_model_with_misspellings(rarities, word_counts)


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct (``text``, ``label``) pairs by lowest text digest.

    Rows with a null label or id are ignored. If an id has several labels, the maximum is used.
    Only the sampled texts are shuffled.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate(valid_labels, ["doc_id"], label="max(int(toxic)) > 0")
    digests = docs.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest")
    labelled = join_lookup_table(digests, doc_labels, ["doc_id"], "inner")
    deduplicated = aggregate(labelled, ["digest", "label"], doc_id="min(doc_id)")
    sampled_keys = deduplicated.orderBy("digest", "label").limit(sample_size)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_keys), "doc_id")
    return (
        add_optimiser_barrier(texts)
        .filter(f"digest = {TEXT_DIGEST}")
        .select("text", "label")
        .distinct()
    )


def _extract_word_occurrences(examples: DataFrame) -> DataFrame:
    """Explode examples into one row per ``word``, with its adjacent words, label and text hash."""
    context_expr = "struct(word AS word, get(words, at - 1) AS before, get(words, at + 1) AS after)"
    return examples.selectExpr("*", "xxhash64(words) AS text").selectExpr(
        "label", "text", f"inline(transform(words, (word, at) -> {context_expr}))"
    )


def _find_significant_terms(
    examples: DataFrame, word_counts: DataFrame, scratch: Scratch
) -> dict[str, float]:
    """Return the rarity of each term that is significantly associated with the toxic label.

    The test uses a Chernoff bound, corrected for multiple comparisons. A toxic count far above a
    term's support indicates near-duplicate texts, so the support is used in its place.
    """
    toxic_words, clean_words = word_counts.selectExpr(
        "sum(toxic)", "sum(total - toxic)"
    ).first()
    if not (toxic_words and clean_words):
        return {}
    base_rate = toxic_words / (toxic_words + clean_words)

    def filter_by_precision(df: DataFrame) -> DataFrame:
        with_share = df.withColumn("share", expr("try_divide(toxic, toxic + clean)"))
        return with_share.filter(f"1 - share <= {double(0.3 * (1 - base_rate))}")

    terms = word_counts.selectExpr(f"{_CANDIDATE_TERMS_EXPR} AS term", "toxic", "total")
    terms = aggregate(terms, ["term"], clean="sum(total - toxic)", toxic="sum(toxic)")
    terms = scratch.save(terms.filter("toxic + clean > 3"))
    candidates = _with_support(
        scratch.save(filter_by_precision(terms)), examples
    ).withColumn("toxic", expr("IF(10 * support >= toxic, toxic, support)"))
    kl_divergence = (
        f"share * ln(share / {double(base_rate)})"
        f" + coalesce((1 - share) * ln((1 - share) / {double(1 - base_rate)}), 0)"
    )
    significant_terms = filter_by_precision(candidates).filter(
        f"try_divide(support, share) * ({kl_divergence}) >= {double(math.log(terms.count() + 20))}"
    )
    term_rows = significant_terms.collect()
    # Derive the text count from deduplicated occurrences, so a near-duplicate counts fractionally.
    toxic_texts = (
        toxic_words / examples.filter("label").selectExpr("avg(size(words))").first()[0]
    )
    return {
        row.term: row.toxic / toxic_texts * clean_words / (row.clean + 0.5)
        for row in _drop_redundant_stems(term_rows)
    }


def _with_support(terms: DataFrame, examples: DataFrame) -> DataFrame:
    """Append ``support``, the number of toxic occurrences that share no adjacent word.

    Support is capped at three times the number of contributing texts. An edit on one side of a
    word leaves its other neighbour unchanged, so near-duplicates add little support. Each
    preceding word is paired with its least shared following word, so near-duplicates do not
    displace other occurrences either.
    """
    occurrences = _extract_word_occurrences(examples.filter("label")).selectExpr(
        "text", "before", "after", f"{_CANDIDATE_TERMS_EXPR} AS term"
    )
    keys = [*terms.columns, "before"]
    pairs = aggregate(
        join_lookup_table(occurrences, terms, ["term"], "inner"),
        [*keys, "after"],
        text="min(text)",
    )
    pairs = pairs.selectExpr("*", "count(*) OVER (PARTITION BY term, after) AS rivals")
    selected_pairs = aggregate(pairs, keys, use="min(struct(rivals, text, after))")
    return aggregate(
        selected_pairs,
        terms.columns,
        support="least(count(DISTINCT use.after), 3 * count(DISTINCT use.text))",
    )


def _drop_redundant_stems(term_rows: list[Row]) -> list[Row]:
    """Drop stems for which one longer term accounts for at least 90% of the toxic count."""
    max_extension_counts: Counter[str] = Counter()
    for row in term_rows:
        for length in range(1, len(row.term)):
            stem = row.term[:length] + STEM_WILDCARD
            if stem != row.term:
                max_extension_counts[stem] = max(max_extension_counts[stem], row.toxic)
    return [
        row for row in term_rows if max_extension_counts[row.term] < 0.9 * row.toxic
    ]


def _build_model_with_misspellings(
    rarities: Mapping[str, float], word_counts: DataFrame
) -> ToxicityModel:
    """Build the model, estimating each term's misspelling weight from its fuzzy matches.

    Fuzzy matches with at least half of their occurrences in clean texts are marked harmless.
    """

    @arrow_udf("string")
    def match_misspelling(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(rarities)
        for words in batches:
            matches = map(lexicon.match, words.to_pylist())
            terms = [
                match.term if match and match.errors else None for match in matches
            ]
            yield pa.array(terms, pa.string())

    fuzzy_matches = word_counts.select(
        "word", expr("2 * toxic <= total AS is_harmless")
    )
    fuzzy_matches = fuzzy_matches.withColumn(
        "term", match_misspelling.asNondeterministic()("word")
    ).dropna()
    rows = fuzzy_matches.collect()
    match_counts = Counter(row.term for row in rows)
    toxic_counts = Counter(row.term for row in rows if not row.is_harmless)
    terms = {
        term: Term(
            rarity,
            (toxic_counts[term] + 2 * DEFAULT_MISSPELLING_WEIGHT)
            / (match_counts[term] + 2),
        )
        for term, rarity in rarities.items()
    }
    return ToxicityModel(terms, frozenset(row.word for row in rows if row.is_harmless))
