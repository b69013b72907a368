"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The data folder contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Every stage
supports null ids and texts, texts of any length, duplicate rows and extra columns of any name.
Empty input produces empty output.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.decontamination import PositionalIndex, measure_contamination
from depotflow.llm.frames import (
    materialize,
    passing_folder,
    unpack_row,
    exclude_documents,
    workspace,
    pack_row,
)
from depotflow.llm.minhash_dedup import TensoredMinHash
from depotflow.llm.packing import pack_pieces, tokenize_into_pieces
from depotflow.llm.quality import FtrlTrainer
from depotflow.llm.queries import SEPARATOR_ID, TOKENIZER_FILE, read_table
from depotflow.llm.suffix_dedup import remove_repeated_bytes
from depotflow.llm.tokens import Vocabulary
from depotflow.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below 0.5.

    The threshold is inclusive, so all documents are kept if there are no labels. Null and blank
    texts are scored like any other.
    """
    model = FtrlTrainer().fit(docs, read_table(spark, sf_dir, "labels"))
    return unpack_row(
        model.score(docs.select(pack_row(docs, "text"), "text")).filter("score >= 0.5"),
        docs,
        "text",
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id document per near-duplicate cluster. Texts without words are never clustered."""
    return TensoredMinHash().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings, respecting character boundaries, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with nothing to remove, including
    null and empty ones, are unchanged.
    """
    input_df = docs.select(
        "doc_id",
        "text",
        pack_row(docs, "text"),
        F.col("text").isNotNull().alias("has_text"),
    )
    deduped_df = remove_repeated_bytes(input_df, whole_characters=True).filter(
        "n_removed < n_bytes OR n_removed = 0"
    )
    deduped_df = deduped_df.withColumn(
        "text", F.when(F.col("has_text"), F.col("kept").cast("string"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return unpack_row(deduped_df, docs, "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Each row is checked independently.

    In the pipeline, this stage runs after substring deduplication. A long item quoted by several
    documents has already been removed from them, so they are kept even though the remaining text may
    contain the answer. To drop those documents too, also run this stage before substring deduplication.
    """
    with passing_folder(spark) as index_dir:
        overlap_df = measure_contamination(
            PositionalIndex.build(docs, index_dir),
            read_table(spark, sf_dir, "benchmark"),
        )
        return exclude_documents(docs, overlap_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and position in a 1,024-token sequence.

    A null or empty text yields only the separator token. Duplicate rows are packed separately.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, Vocabulary.from_file(TOKENIZER_FILE, SEPARATOR_ID))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(
        arguments.output, compression="zstd"
    )
