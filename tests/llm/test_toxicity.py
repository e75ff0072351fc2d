"""Test the lexicon automaton against a reference edit distance, and the weighting of matches.

The insults are synthetic test data, and the misspellings are intentional.
"""

import math
import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm.lexicon import Lexicon, Match, max_edit_distance
from marketlens.llm.toxic_terms import train_toxicity_model
from marketlens.llm.toxicity import Term, ToxicityModel, with_toxicity
from marketlens.sources.tables import create_local_df
from tests.llm.corpora import (
    check_and_collect_rows,
    documents,
    make_docs_with_ids,
    generate_words,
    add_conflicting_columns,
)

MODEL = ToxicityModel(
    {"nitwit": Term(), "dullard": Term()}, harmless=frozenset({"bullard", "dollard"})
)
LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXT_WORDS = "what lovely weather we had until some nitwit left the garden gate wide open".split()
WORD_STRATEGY = st.text("abc", min_size=1, max_size=11)


@cache
def distance(source: str, target: str) -> int:
    if not source or not target:
        return len(source + target)
    costs = [
        distance(source[1:], target[1:]) + (source[0] != target[0]),
        distance(source[1:], target) + 1,
        distance(source, target[1:]) + 1,
    ]
    if len(source) > 1 and source[:2] == target[1::-1]:
        costs.append(distance(source[2:], target[2:]) + 1)
    return min(costs)


def score_texts(spark, texts, model=MODEL) -> list[float]:
    return [
        row.score
        for row in with_toxicity(make_docs_with_ids(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def train_with_background_corpus(
    spark, toxic_texts: list[str], **options
) -> ToxicityModel:
    """Train on ``toxic_texts`` plus 900 background texts, 30 of them toxic with two insults each."""
    rng = random.Random(5)
    toxic = [
        generate_words(rng, 60, vocabulary=300) + ["nitwit", "dullard"]
        for _ in range(30)
    ]
    toxic = [" ".join(rng.sample(words, len(words))) for words in toxic] + toxic_texts
    texts = toxic + [
        " ".join(generate_words(rng, 60, vocabulary=300)) for _ in range(870)
    ]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    return train_toxicity_model(
        make_docs_with_ids(spark, texts),
        create_local_df(spark, labels, LABEL_SCHEMA),
        **options,
    )


@given(st.lists(WORD_STRATEGY, max_size=40), st.lists(WORD_STRATEGY, max_size=40))
def test_automaton_finds_nearest_term(terms, words):
    lexicon = Lexicon(terms)
    for word in words + [term[:2] + term[3:1:-1] + term[5:] for term in terms]:
        candidates = (
            Match(distance(word[1:], term[1:]), term)
            for term in terms
            if term[0] == word[0]
        )
        valid_matches = [
            match
            for match in candidates
            if match.errors <= max_edit_distance(match.term)
        ]
        assert lexicon.match(word) == min(valid_matches, default=None)


def test_matches_stems_and_leetspeak():
    lexicon = Lexicon(["oaf*", "nitwit"])
    assert lexicon.match("0afish") == (0, "oaf*")
    assert lexicon.match("n1tw!t") == (0, "nitwit")
    assert lexicon.match("loaf") is None


def test_context_separates_abuse_from_quotation(spark):
    targeted, plain, misspelled, quoted, reported, negated, harmless = score_texts(
        spark,
        [
            "You NITWIT!",
            "what a nitwit",
            "you nitwti",
            "“you nitwit, you dullard”, ran the letter",
            "he called her a nitwit",
            "you are not a nitwit",
            "you met Dollard",
        ],
    )
    assert targeted > plain > misspelled >= 0.7 > max(quoted, reported, negated)
    assert harmless < 0.01


def test_edge_case_rows(spark):
    rows = [
        (None, "nitwit"),
        (1, None),
        (2, ""),
        (3, "calm " * 100_000 + "nitwit " * 5),
        *[(4, "calm")] * 2,
    ]
    scored_df = with_toxicity(
        add_conflicting_columns(documents(spark, rows), "score"), MODEL
    )
    rounded = [
        (doc_id, round(score, 1))
        for doc_id, score in check_and_collect_rows(scored_df, "doc_id", "score")
    ]
    assert rounded == [(None, 1), (1, 0), (2, 0), (3, 1), (4, 0), (4, 0)]


def test_learns_toxic_terms_but_not_benign_words_from_duplicated_text(spark):
    rng = random.Random(11)

    def make_text(*extra_words: str) -> str:
        words = generate_words(rng, 60, vocabulary=300) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    toxic = [make_text("nitwit", f"zorp{suffix}") for suffix in "lmopqrstuvwxyz" * 2]
    toxic += [f"{make_text()} the lovely weather nitwit"] * 20
    texts = toxic + [make_text("the", "nitpit") for _ in range(300)]
    labels = create_local_df(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(
        make_docs_with_ids(spark, texts), labels, known_terms=["Dullard"]
    )
    assert model.terms.keys() == {"nitwit", "zorp*", "dullard"}
    assert model.harmless == {"nitpit"}


def test_exact_duplicates_do_not_affect_sample_or_model(spark):
    model = train_with_background_corpus(
        spark, [" ".join(TOXIC_TEXT_WORDS)] * 450, sample_size=901
    )
    assert model.terms.keys() == {"nitwit", "dullard"}
    assert model == train_with_background_corpus(spark, [" ".join(TOXIC_TEXT_WORDS)])


@pytest.mark.parametrize(
    "places",
    [range(len(TOXIC_TEXT_WORDS)), [TOXIC_TEXT_WORDS.index("nitwit") - 1]],
    ids=["anywhere", "beside the insult"],
)
def test_near_duplicates_do_not_add_or_remove_terms(spark, places):
    rng, near_duplicates = random.Random(3), []
    for i in rng.choices(places, k=450):
        words = (
            TOXIC_TEXT_WORDS[:i]
            + generate_words(rng, 1, vocabulary=300)
            + TOXIC_TEXT_WORDS[i + 1 :]
        )
        near_duplicates.append(" ".join(words))
    model = train_with_background_corpus(spark, near_duplicates)
    assert model.terms.keys() == {"nitwit", "dullard"}
    assert min(score_texts(spark, ["you nitwit", "you dullard"], model)) >= 0.7


def test_empty_tables(spark):
    model = train_toxicity_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_texts(spark, ["nitwit"], model)[0] < 0.01 and score_texts(spark, []) == []
    )


def test_scores_match_reference_implementation(spark):
    def compute_reference_score(words: list[str]) -> float:
        unquoted = [word.strip('"') for word in words]
        log_odds = MODEL.bias
        for i, word in enumerate(unquoted):
            edit_distance = min(distance(word, term) for term in MODEL.terms)
            if edit_distance > 1 or word in MODEL.harmless:
                continue
            context = unquoted[max(i - 4, 0) : i + 5]
            preceding = unquoted[max(i - 3, 0) : i]
            weight = 0.3 ** (word != words[i]) * 0.5 ** (
                ("said" in context) + ("not" in preceding)
            )
            if weight == 1 and "you" in context:
                weight = 1.25
            log_odds += (
                math.log(1 + Term().rarity / (len(words) + 50))
                * 0.75**edit_distance
                * weight
            )
        return 1 / (1 + math.exp(-log_odds))

    rng = random.Random(8)
    term_variants = [
        "nitwit",
        '"nitwit"',
        "nitwti",
        '"dulard"',
        "dullard",
        "dollard",
        "dullness",
    ]
    word_pool = (
        term_variants + ["you", "said", "not"] * 3 + ["rain", "gate", "open"] * 12
    )
    texts = [rng.choices(word_pool, k=rng.randrange(16)) for _ in range(600)]
    actual = score_texts(spark, [" ".join(words) for words in texts])
    assert actual == pytest.approx(
        [compute_reference_score(words) for words in texts], rel=1e-12
    )
