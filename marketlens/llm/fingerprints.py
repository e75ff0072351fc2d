"""Document fingerprinting with winnowing (Schleimer et al., SIGMOD 2003), in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.literals import string
from marketlens.llm.array_sql import let
from marketlens.llm.arrays import doubling_steps

# A token is a run of letters and digits, or a single character of a script written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = string(
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[{_UNSPACED_SCRIPT_RANGES}]"
)
# Pack an n-gram's hash and position into one long, so the minimum is the rightmost minimum hash.
_POSITION_BITS = 28
_POSITION_MASK = f"{(1 << _POSITION_BITS) - 1}L"


@dataclass(frozen=True)
class Winnowing:
    """Select the minimum hash in each sliding window of ``window`` n-grams of ``gram`` tokens.

    Texts that share ``gram + window - 1`` consecutive tokens are guaranteed to share a selected
    hash at a position within that run. Case, punctuation and whitespace are ignored.
    """

    gram: int = 3
    window: int = 6

    def __post_init__(self):
        if not (1 <= self.gram <= 64 and self.window >= 1):
            raise ValueError(
                "a gram has 1 to 64 tokens, and a window at least one gram"
            )

    def grams(self, text: str) -> str:
        """Return SQL for all n-gram hashes. A text with 1 to ``gram`` tokens yields one n-gram.

        Uses a cyclic polynomial rolling hash, which rotates by one bit for each token added.
        """
        words = f"regexp_extract_all(lower(coalesce({text}, '')), {_TOKEN_PATTERN}, 0)"
        hashes = "tokens"
        for offset in range(1, self.gram):
            rolling_hash = "(shiftleft(hash, 1) | shiftrightunsigned(hash, 63)) ^ coalesce(next, 0L)"
            hashes = f"zip_with({hashes}, {_drop_first('tokens', offset)}, (hash, next) -> {rolling_hash})"
        ngram_hashes = (
            f"slice({hashes}, 1, greatest(size(tokens) - {self.gram - 1}, 1))"
        )
        return let(
            "tokens", f"transform({words}, word -> xxhash64(word))", ngram_hashes
        )

    def fingerprint(self, text: str) -> str:
        """Return SQL for the selected n-grams in order, with token ``position`` and ``hash``."""
        min_keys = f"transform(grams, (hash, at) -> (hash | {_POSITION_MASK}) - at)"
        for step in doubling_steps(1, self.window):
            pairwise_min = f"zip_with(keys, {_drop_first('keys', step)}, (one, other) -> least(one, other))"
            min_keys = let("keys", min_keys, pairwise_min)
        selected = f"array_distinct(slice({min_keys}, 1, greatest(size(grams) - {self.window - 1}, 1)))"
        position = f"int(~key & {_POSITION_MASK})"
        entry = f"struct({position} AS position, grams[{position}] AS hash)"
        return let("grams", self.grams(text), f"transform({selected}, key -> {entry})")


def with_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's text.

    Rows are processed independently, regardless of id or length. A text with no tokens, including
    null and empty text, gets an empty fingerprint; any other gets at least one n-gram. Ties within
    a window go to the rightmost hash. An existing ``fingerprint`` column is replaced, and empty
    input produces empty output.
    """
    return docs.withColumn("fingerprint", expr(winnowing.fingerprint("text")))


def jaccard_similarity(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    operands = f"{left}.hash, {right}.hash"
    return f"coalesce(try_divide(size(array_intersect({operands})), size(array_union({operands}))), 1D)"


def format_fingerprint(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as comma-separated hex ``position:hash`` pairs."""
    item = "hex(mark.position) || ':' || hex(mark.hash)"
    return f"array_join(transform({fingerprint}, mark -> {item}), ',')"


def _drop_first(values: str, count: int) -> str:
    return f"slice({values}, {count + 1}, size({values}))"
