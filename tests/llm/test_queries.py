"""Test the predefined corpus queries on the provided datasets."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.jaccard_join import with_similarity_components
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force, embeddings
from tests.support import get_data_dir, collect_sorted


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_suffix_dedup(spark, folder, rows):
    assert collect_sorted(queries.suffix_dedup(spark, folder)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes),
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(
            rows, brute_force.remove_seen_substrings(rows, 50)
        )
    ]


def test_jaccard_join(spark, folder, rows):
    expected = [row[:4] for row in brute_force.find_near_duplicate_groups(rows, 3, 0.9)]
    assert collect_sorted(queries.jaccard_join(spark, folder)) == [
        (*row[:2], row[3]) for row in expected
    ]
    components_df = with_similarity_components(
        queries.read_documents(spark, folder), 3, 0.9
    )
    assert (
        collect_sorted(components_df["doc_id", "n_shingles", "n_links", "component_id"])
        == expected
    )


def test_pii(spark, folder, rows):
    actual = collect_sorted(queries.pii(spark, folder))
    for (_, text), (_, *counts, digest, spans) in zip(rows, actual, strict=True):
        expected_spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(serialized_spans.encode()) and spans.startswith(
            serialized_spans
        )


def test_toxicity_on_held_out_labels(spark, folder):
    labels = queries.read_labels(spark, folder)
    scored = queries.toxicity(spark, folder).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.02


def test_quality_rules(spark, folder, rows):
    quality_df = queries.quality_rules(spark, folder)
    assert collect_sorted(quality_df.drop("kept", "rule")) == [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    labelled_df = quality_df.where("NOT base_failed").join(
        queries.read_labels(spark, folder), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.97


def test_source_mix(spark, folder, rows):
    mix_pdf = queries.source_mix(spark, folder).toPandas()
    assert len(mix_pdf) == len(rows) and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    assert by_source.target.sum() == pytest.approx(mix_pdf["size"].sum())


def test_best_fit_packing(spark, folder, rows):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed_rows = collect_sorted(queries.best_fit_packing(spark, folder))
    assert [row[:5] for row in packed_rows] == expected
    min_bins = math.ceil(sum(row[3] for row in packed_rows) / 2048)
    assert len({row[5] for row in packed_rows}) <= 1.01 * min_bins


def digest_of(values) -> str:
    return sha256(",".join(map(str, np.ravel(values).tolist())).encode())


def test_sentence_pieces(spark, folder, rows):
    processor = SentencePieceProcessor(
        queries.tokenizer_path(name=queries.PIECE_MODEL_FILE)
    )
    encoded = processor.encode([text for _, text in rows])
    assert collect_sorted(queries.sentence_pieces(spark, folder)) == [
        (doc_id, len(ids), digest_of(ids), sha256(processor.decode(ids).encode()))
        for (doc_id, _), ids in zip(rows, encoded)
    ]


@pytest.fixture(scope="module")
def labelled_vectors(spark, folder, tmp_path_factory):
    """Write the provided embeddings with label 0 set to null; return the rows and the directory."""
    records = (
        pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pylist()
    )
    rows = [(row["vec_id"], row["embedding"], row["label"] or None) for row in records]
    path = str(tmp_path_factory.mktemp("vectors"))
    vectors = create_local_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    vectors.write.parquet(f"{path}/embeddings.parquet")
    return rows, path


def test_vector_codes(spark, labelled_vectors):
    rows, path = labelled_vectors
    codebooks, encoded = embeddings.reference_pq_codes(
        [row[:2] for row in rows], 64, 16, 64, iterations=2
    )
    error_by_label = Counter()
    for (*_, label), (*_, error) in zip(rows, encoded, strict=True):
        error_by_label[label] += error
    assert collect_sorted(queries.vector_codes(spark, path)) == [
        (vec_id, code.hex(), error, error_by_label[label], digest_of(codebooks))
        for (*_, label), (vec_id, code, error) in zip(rows, encoded)
    ]


def test_centroid_clusters(spark, labelled_vectors):
    rows, path = labelled_vectors
    centroids, assignments = embeddings.reference_clusters(
        [row[:2] for row in rows], 64, 40, 5, seed=2
    )
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = list(map(digest_of, centroids))
    assert collect_sorted(queries.centroid_clusters(spark, path)) == [
        (vec_id, cluster, distance, inertia[cluster], inertia.total(), digests[cluster])
        for vec_id, cluster, distance in assignments
    ]


@pytest.mark.parametrize("query", [queries.vector_codes, queries.centroid_clusters])
def test_vector_queries_handle_empty_table(spark, folder, tmp_path, query):
    queries.read_embeddings(spark, folder).limit(0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert query(spark, str(tmp_path)).collect() == []
