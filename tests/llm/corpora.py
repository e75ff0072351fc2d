"""Small synthetic corpora and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.sources.tables import create_local_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "id",
    "result",
    "size",
    "start",
    "value",
    "label",
    "copies",
    "a.b`c",
)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words of 1 to 14 letters, with no digits."""
    digit_to_letter = str.maketrans("0123456789", "abcdéfghik")
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        str(word_id).translate(digit_to_letter) + "n" * (word_id % 11)
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
    return words


def make_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus with exact duplicates, near duplicates and shared passages.

    It also includes null, blank, periodic and very long texts.
    """
    rng = random.Random(seed)
    originals = [generate_words(rng, rng.randrange(40, 200)) for _ in range(12)]
    passage = generate_words(rng, 60)
    texts = [
        *originals,
        *originals[:3],
        *(
            apply_random_edits(rng, rng.choice(originals[:5]), rng.randrange(1, 4))
            for _ in range(40)
        ),
        *(
            generate_words(rng, 9)
            + passage[trim : 60 - trim // 2]
            + generate_words(rng, 5)
            for trim in range(20)
        ),
        ["na"] * 90,
        ["tick", "tock"] * 18,
        generate_words(rng, 45) * 2,
        generate_words(rng, 40_000) + passage,
    ]
    rng.shuffle(texts)
    rows: list[Document] = [
        (3 * i - 20, " ".join(words)) for i, words in enumerate(texts)
    ]
    duplicate_text = " ".join(generate_words(rng, 50))
    null_id_text = " ".join(generate_words(rng, 50))
    return rows + [
        (1000, None),
        (1001, ""),
        (1002, " \t\n"),
        (1003, "Two words"),
        (1004, "two\x0bWORDS\r\n"),
        (1005, "\n" + " \t".join(originals[7]) + " "),
        (1006, "no break 😀 漢字 \x00 " * 3),
        (1007, duplicate_text),
        (1007, duplicate_text),
        (1008, " ".join(originals[8][:50])),
        (1008, " ".join(originals[9][5:])),
        (None, null_id_text),
        (None, null_id_text + " more"),
        (None, " ".join(originals[10])),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def make_docs_with_ids(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def add_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output names, each set to its own name."""
    return docs.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def check_and_collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return ``columns`` as sorted tuples."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
