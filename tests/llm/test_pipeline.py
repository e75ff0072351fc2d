"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from marketlens.sources.scratch import write_temp_table
from marketlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect_rows,
    make_edge_case_corpus,
    add_conflicting_columns,
)
from tests.support import get_data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic email address in a text long enough to pass the quality filter.
PII_DOCUMENT = (
    2000,
    "please write to me at someone@example.org if any of this is unclear",
    None,
    "rare",
    0,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    short_rows = [row for row in make_edge_case_corpus() if len(row[1] or "") < 100_000]
    rows = [
        (*row, "en", ("a", "b", None)[i % 3], None) for i, row in enumerate(short_rows)
    ]
    add_conflicting_columns(
        create_local_df(spark, [*rows, PII_DOCUMENT], SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_takes_effect_and_full_run_matches_chained_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = write_temp_table(stage(spark, docs, folder), "test")
        assert docs.dtypes == input_df.dtypes
        results.append(check_and_collect_rows(docs, "doc_id", "text"))
    filtered, deduplicated, redacted, mixed = results

    assert not any(brute_force.compute_quality_counts(text)[-1] for _, text in filtered)
    assert len(deduplicated) == len(
        {row[-1] for row in brute_force.find_near_duplicate_groups(filtered, 5, 0.8)}
    )
    assert set(redacted) - set(deduplicated) == {
        (2000, PII_DOCUMENT[1].replace("someone@example.org", "[EMAIL]"))
    }
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 3
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    first_chunks = corpus_pipeline.run(spark, folder).filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        doc_id for doc_id, _ in mixed
    )


def test_rules_learned_from_real_labels_reject_more_than_base_checks(spark):
    data_dir = get_data_dir("sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    accepted_ids = {
        row.doc_id
        for row in corpus_pipeline.filter_quality(spark, docs, data_dir).collect()
    }
    base_accepted_ids = {
        row.doc_id
        for row in docs.collect()
        if not brute_force.compute_quality_counts(row.text)[-1]
    }
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    label_matches = [
        (row.doc_id in accepted_ids) == row.quality
        for row in labels
        if row.doc_id in base_accepted_ids
    ]
    assert accepted_ids < base_accepted_ids and sum(label_matches) >= 0.97 * len(
        label_matches
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_input_and_single_long_document(spark, folder, stage):
    assert stage(spark, create_local_df(spark, [], SCHEMA), folder).collect() == []
    longest_text = max((text or "" for _, text in make_edge_case_corpus()), key=len)
    result = stage(
        spark,
        create_local_df(spark, [(1, longest_text, None, None, None)], SCHEMA),
        folder,
    )
    assert {row.doc_id for row in result.collect()} == {1}
