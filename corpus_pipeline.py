"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is checkpointed as Parquet, so losing an executor recomputes at most one stage.
All stages but the last preserve their input columns. An empty corpus produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ferrocast.llm import queries
from ferrocast.llm.language_id import identify_languages
from ferrocast.llm.simhash import drop_near_duplicates
from ferrocast.llm.texts import unnest_columns, nest_columns
from ferrocast.llm.toxicity import score_toxicity
from ferrocast.session import create_session
from ferrocast.storage.scratch import scratch_scope, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty; without labels, nothing is dropped."""
    model = queries.train_corpus_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return unnest_columns(
        score_toxicity(nest_columns(docs, text=col("text")), model).where(
            "predicted = 0"
        )
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages, regardless of their label.

    Drops documents whose text is null, ambiguous or has no letters. If none are labelled, all are dropped.
    """
    predictions = identify_languages(
        nest_columns(docs, text=col("text")), queries.train_corpus_language_model(docs)
    )
    return unnest_columns(predictions.where("NOT ambiguous"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Null and wordless texts form one group."""
    return drop_near_duplicates(docs, queries.MAX_BIT_DISTANCE, queries.SHINGLE_WORDS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row zero to three times. Null counts as its own source."""
    return queries.plan_standard_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and packed position, including repeated rows. Null text is treated as empty."""
    return queries.pack_corpus(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = create_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
