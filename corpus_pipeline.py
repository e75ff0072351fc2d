"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
regardless of name, and every stage returns an empty DataFrame for empty input::

    spark-submit corpus_pipeline.py --data warehouse --output training/pieces
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from marketlens.llm import queries
from marketlens.llm.jaccard_join import drop_near_duplicates
from marketlens.llm.mixing import assign_cyclic_weights, get_mixed_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.pii import redact_pii
from marketlens.llm.quality import drop_low_quality, learn_quality_rules
from marketlens.session import build_session
from marketlens.sources.folders import write_table
from marketlens.sources.scratch import Scratch, write_temp_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from the labels in ``sf_dir``.

    Null, empty and very short texts are dropped. Duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, queries.read_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard on 5-word shingles).

    Duplicate rows are reduced to one. Texts with no words never match, so all of them are kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Long texts are scanned in full, and nulls stay null.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to cyclic source weights of 1, 2 and 3, then interleave them.

    A document appears at most three times and keeps its id. Null counts as a source and is ordered
    last. Texts with no words are dropped.
    """
    return get_mixed_documents(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into 2,048-token sequences.

    Each task packs a contiguous range of the mix. A null or empty text yields only the end token.
    """
    packed_df = pack_documents(
        docs, queries.tokenizer_path(), queries.END_ID, capacity=2048
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with Scratch(spark, "corpus-stages") as scratch:
        for stage_index, (_, stage) in enumerate(upstream_stages):
            previous_docs, docs = docs, scratch.save(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.drop(previous_docs)
        return write_temp_table(final_stage(spark, docs, sf_dir), "training-pieces")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="a folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the table of packed pieces to write"
    )
    args = parser.parse_args()
    write_table(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
