"""Score toxicity from exact and fuzzy lexicon matches, weighted by their context."""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm import documents
from marketlens.llm.lexicon import Lexicon

# Alphanumeric tokens, allowing internal symbols that may be substitutes for letters.
TOKEN_PATTERN = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
DEFAULT_MISSPELLING_WEIGHT = 0.75

_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^[ \t]*>.*', re.MULTILINE
)
# Context cues in English, French, German and Spanish: reported speech or mention of a word,
# negation just before the match, and second-person address.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quote quoted word term slur insult"
    " dit écrit mot insulte sagte nannte schrieb wort dijo llamó escribió palabra".split()
)
_NEGATION_WORDS = frozenset(
    "not never nobody isn aren pas jamais nicht kein keine nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u ur toi vous dich dein bist tú eres usted".split()
)
_CONTEXT_WORDS = 4
_CONTEXT_CHARACTERS = 80
# Added to every text's word count so that a hit in a very short text is not overweighted.
_LENGTH_SMOOTHING_WORDS = 50

_HIT_TYPE = pa.struct(
    {
        "word": pa.string(),
        "term": pa.string(),
        "errors": pa.int32(),
        "evidence": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_TYPE)})


@dataclass(frozen=True)
class Term:
    """Scoring weights for a lexicon term.

    ``rarity`` is the number of words of clean text that contain the term as often as one toxic
    document does. ``if_misspelled`` is the multiplier applied to the evidence of a fuzzy match.
    """

    rarity: float = 1e6
    if_misspelled: float = DEFAULT_MISSPELLING_WEIGHT


@dataclass(frozen=True)
class ToxicityModel:
    """Lower-case terms, an allowlist of ``harmless`` near matches, and the baseline log odds."""

    terms: Mapping[str, Term]
    harmless: frozenset[str] = frozenset()
    bias: float = -6.0


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append the lexicon ``hits`` and a toxicity ``score`` from 0 to 1 based on their evidence.

    A hit's evidence is its log-likelihood ratio between a toxic text and a clean text of this
    length. It is down-weighted inside quotations, near a reported-speech cue and after a negation;
    otherwise second-person address boosts it. Rows are scored independently, regardless of id or
    length. Null and empty texts have no hits and get the minimum score.
    Existing columns with an output name are replaced. Empty input gives an empty result.
    """

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.terms)
        for texts in batches:
            hit_lists = (
                list(_find_hits((text.as_py() or "").lower(), model, lexicon))
                for text in texts
            )
            yield pa.array(
                [(_compute_score(hits, model), hits) for hits in hit_lists],
                _RESULT_TYPE,
            )

    # Mark the UDF nondeterministic so that a downstream filter on the score does not run it twice.
    result_col = score_texts.asNondeterministic()(make_valid_utf8("text"))
    return documents.unwrap_with_fields(documents.wrap_rows(docs), result_col)


def _compute_score(hits: list[tuple], model: ToxicityModel) -> float:
    return 1 / (1 + math.exp(-model.bias - sum(evidence for *_, evidence in hits)))


def _find_hits(text: str, model: ToxicityModel, lexicon: Lexicon) -> Iterator[tuple]:
    words = TOKEN_PATTERN.findall(text)
    matches = {
        word: match
        for word in set(words) - model.harmless
        if (match := lexicon.match(word)) and not word.isdigit()
    }
    if not matches:
        return
    quote_offsets = [
        offset
        for quotation in _QUOTATION_PATTERN.finditer(text)
        for offset in quotation.span()
    ]
    for token in TOKEN_PATTERN.finditer(text):
        if match := matches.get(token[0]):
            term = model.terms[match.term]
            evidence = math.log1p(term.rarity / (len(words) + _LENGTH_SMOOTHING_WORDS))
            spelling_weight = term.if_misspelled if match.errors else 1
            is_quoted = bisect_right(quote_offsets, token.start()) % 2 == 1
            context_weight = _context_weight(text, token, is_quoted)
            yield token[
                0
            ], match.term, match.errors, evidence * spelling_weight * context_weight


def _context_weight(text: str, token: re.Match, is_quoted: bool) -> float:
    start, end = token.span()
    before = TOKEN_PATTERN.findall(text, max(start - _CONTEXT_CHARACTERS, 0), start)[
        -_CONTEXT_WORDS:
    ]
    after = TOKEN_PATTERN.findall(text, end, end + _CONTEXT_CHARACTERS)[:_CONTEXT_WORDS]
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(before + after)
    is_negated = not _NEGATION_WORDS.isdisjoint(before[-3:])
    if is_quoted or is_reported or is_negated:
        return 0.3**is_quoted * 0.5**is_reported * 0.5**is_negated
    return 1 if _SECOND_PERSON_WORDS.isdisjoint(before + after) else 1.25
