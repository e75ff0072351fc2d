"""Shared helpers for tokenizing, deduplicating texts and joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marketlens.functions.literals import string
from marketlens.operators.keyed import aggregate, join_lookup_table

WORD_PATTERN = string(r"[^\x20\x09-\x0D]+")
TEXT_OR_EMPTY = "coalesce(text, '')"
TEXT_DIGEST = f"unhex(sha2({TEXT_OR_EMPTY}, 256))"
# Sorts documents by ID, nulls last.
ID_SORT_KEY = f"coalesce(doc_id, {2**63 - 1}L)"


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, ``copies`` count and minimum ``doc_id``.

    Materialize the result before use, since ``text_id`` is nondeterministic until then.
    """
    texts = docs.selectExpr(f"{TEXT_OR_EMPTY} AS text", "doc_id")
    return aggregate(
        texts, ["text"], doc_id="min(bigint(doc_id))", copies="count(*)"
    ).selectExpr(
        "monotonically_increasing_id() AS text_id", f"{TEXT_DIGEST} AS digest", "*"
    )


def wrap_rows(docs: DataFrame, digest_lookup: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``text`` and all input columns in a ``row`` struct to avoid name clashes.

    If given, ``digest_lookup`` is joined on the text's ``digest`` and its columns are appended. It
    must have at most one row per digest.
    """
    wrapped_df = docs.selectExpr("struct(*) AS row")
    if digest_lookup is not None:
        keyed_df = docs.selectExpr("struct(*) AS row", f"{TEXT_DIGEST} AS digest")
        wrapped_df = join_lookup_table(keyed_df, digest_lookup, ["digest"])
    return wrapped_df.selectExpr("*", "row.doc_id AS doc_id", "row.text AS text")


def unwrap_rows(wrapped_df: DataFrame, **output_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting one column per keyword SQL expression."""
    row = col("row")
    for name, expr in output_exprs.items():
        row = row.withField(name, F.expr(expr))
    return wrapped_df.select(row.alias("row")).select("row.*")


def unwrap_with_fields(wrapped_df: DataFrame, result: Column) -> DataFrame:
    """Like :func:`unwrap_rows`, but take the output columns from the ``result`` struct's fields."""
    result_df = wrapped_df.select("row", result.alias("result"))
    field_names = result_df.schema["result"].dataType.names
    return unwrap_rows(result_df, **{name: f"result.{name}" for name in field_names})


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for a hash-based sample of IDs.

    Label rows with a null label or ID are ignored; if an ID has several labels, the maximum is
    used. At most ``sample_size`` IDs are sampled and broadcast, so the texts are not shuffled.
    """
    valid_labels = labels.filter(f"doc_id IS NOT NULL AND {label_col} IS NOT NULL")
    labels_by_id = aggregate(
        valid_labels, ["doc_id"], label=f"max(int({label_col})) > 0"
    )
    sample = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
