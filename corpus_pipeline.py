"""A five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage consumes the full output of the previous one, and all but the last preserve their input columns. The corpus
folder also supplies the toxicity labels and the benchmark. Null text is treated as empty and stays null, long text is
not truncated, rows with null ids are processed like any others, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from brookmill.llm.decontamination import drop_contaminated
from brookmill.llm.packing import pack_documents, explode_pieces
from brookmill.llm.sanitisation import sanitise
from brookmill.llm.simhash import drop_near_duplicates
from brookmill.llm.tables import load_table, load_training_labels
from brookmill.llm.tokenization import TextEncoder
from brookmill.llm.toxicity import drop_toxic, fit_toxicity
from brookmill.session import build_session, new_work_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity model on the labelled subset of ``docs`` and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each SimHash cluster.

    Exact duplicates share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, keeping all rows and updating ``n_chars`` if present."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece, with its position and token ids."""
    return explode_pieces(
        pack_documents(docs, TextEncoder.word_bpe(end_id=1), capacity=2048)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work_dir = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a stored corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
