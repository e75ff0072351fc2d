"""Predefined reports on the corpus in a data directory, each a function of ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label).
The reports return digests in place of the texts, token ids and models that the operators produce.
"""

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.literals import string
from marketlens.llm.centroids import cluster_vectors
from marketlens.llm.documents import TEXT_OR_EMPTY, WORD_PATTERN
from marketlens.llm.fingerprints import (
    format_fingerprint,
    jaccard_similarity,
    with_fingerprints,
)
from marketlens.llm.jaccard_join import with_similarity_components
from marketlens.llm.mixing import assign_cyclic_weights, mix_sources
from marketlens.llm.packing import pack_documents
from marketlens.llm.piece_model import read_piece_model
from marketlens.llm.pii import DISCOVERED_KIND, with_pii_spans
from marketlens.llm.pii_rules import RULES
from marketlens.llm.quality import learn_quality_rules, with_quality
from marketlens.llm.sentence_pieces import with_round_trip
from marketlens.llm.suffix_dedup import remove_duplicate_substrings
from marketlens.llm.toxic_terms import train_toxicity_model
from marketlens.llm.toxicity import with_toxicity
from marketlens.llm.vector_codes import train_codebooks, with_codes
from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.sources.scratch import write_temp_table
from marketlens.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 0
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"
_TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def tokenizer_path(directory: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained with a third of the labels held out."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(f"NOT {_HOLDOUT_CONDITION}")
    )
    return with_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {_TOXICITY_THRESHOLD}D) AS predicted",
        "size(hits) AS n_hits",
    )


def pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the built-in kinds, plus all spans."""

    def format_spans(spans: str) -> str:
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans}, span -> {span_expr}), ',')"

    base_spans = f"filter(spans, span -> span.kind != '{DISCOVERED_KIND}')"
    return with_pii_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans.kind, kind -> kind = '{kind}'))) n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_documents(spark, data_dir)
    components = with_similarity_components(
        docs, words=3, threshold=0.9, count_links=False
    )
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    usage = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed by 50-byte substring deduplication and a digest of the remainder."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, filter result, and the learned rule that rejects it."""
    docs = read_documents(spark, data_dir)
    quality_df = with_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    docs = read_documents(spark, data_dir)
    pieces = pack_documents(docs, tokenizer_path(), END_ID, capacity=2048)
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def compare_edits(pairs: DataFrame) -> DataFrame:
    """Report each document's similarity to its edited ``text`` and to another document.

    ``pairs`` holds the two documents, with their fingerprints, as the structs ``own`` and ``next``.
    """
    return with_fingerprints(pairs).selectExpr(
        "own.doc_id",
        "bigint(length(own.text)) AS n_chars",
        "sha2(text, 256) AS edited_sha256",
        f"{format_fingerprint('own.fingerprint')} AS fingerprint",
        f"{format_fingerprint('fingerprint')} AS edited_fingerprint",
        f"{jaccard_similarity('own.fingerprint', 'fingerprint')} AS near_edited",
        f"{jaccard_similarity('own.fingerprint', 'next.fingerprint')} AS near_next",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    model = read_piece_model(tokenizer_path(name=PIECE_MODEL_FILE))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(docs, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's 16-byte code and error, its label's error and the codebook digest."""
    vectors = read_embeddings(spark, data_dir)
    codebooks = train_codebooks(vectors, parts=16, size=64, iterations=2, scale=256)
    # Wrap the label in a struct so that null labels also match in the join.
    projected = with_codes(vectors, codebooks).selectExpr(
        "vec_id", "code", "error", "struct(label) label"
    )
    encoded = write_temp_table(projected, "vector-codes")
    label_errors = aggregate(encoded, ["label"], label_error="try_sum(error)")
    return join_lookup_table(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"{_sha256_of_ints(codebooks.entries)} AS codebooks_sha256",
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters and report inertia and its centroid's digest."""
    clustering = cluster_vectors(
        read_embeddings(spark, data_dir).select("vec_id", "embedding"),
        dimension=64,
        clusters=40,
        iterations=5,
        scale=256,
        seed=2,
    )
    digests = f"array({', '.join([*map(_sha256_of_ints, clustering.centroids), 'string(NULL)'])})"
    clusters = aggregate(
        clustering.members, ["cluster"], cluster_inertia="try_sum(distance)"
    )
    clusters = clusters.selectExpr("*", "try_sum(cluster_inertia) OVER () AS inertia")
    # There is one row per cluster, so the unpartitioned window and the broadcast stay small.
    return clustering.members.join(clusters.hint("broadcast"), "cluster").selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        f"{digests}[cluster] AS centroid_sha256",
    )


def _sha256_of_ints(values: np.ndarray) -> str:
    """Return a SQL literal with the SHA-256 of the values as comma-separated decimal integers."""
    return string(hashlib.sha256(",".join(map(str, values.flat)).encode()).hexdigest())
