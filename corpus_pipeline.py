"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is written
as Parquet to shared storage before the next stage reads it, so losing an executor recomputes at most part of one
stage. All stages except the last return input rows unchanged, including any extra columns. All accept empty input.

Command line: ``python corpus_pipeline.py <input folder> <output folder>``.
"""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup, jobs, language_id, mixing, packing, simhash
from tallyhouse.session import build_session
from tallyhouse.sources.inputs import input_fingerprint
from tallyhouse.sources.warehouse import Warehouse, count_table_rows


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts that match none of those languages.

    Texts that are null, empty or contain no letters are dropped. A null label alone does not drop a text, and
    duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_identified_languages(
        docs, jobs.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring ASCII case. Null text equals empty text; null ids rank last."""
    return exact_dedup.drop_duplicates(docs, jobs.DEDUP_KEEP_STRATEGY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Texts without words form a single cluster; null ids rank last.
    """
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_SIZE, jobs.MAX_HAMMING_DISTANCE
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample whole documents to approximate the recipe's weights. A null language or source forms its own group.

    Sampling is limited to one epoch, because upsampling would reintroduce duplicates after deduplication.
    """
    return mixing.mix_sources(docs, replace(jobs.RECIPE, max_epochs=1)).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids, their checksum and its position in the packed output.

    Null and empty texts yield only the EOS token, long texts are split into full-length windows, and every row is
    packed. Use ``packing.assemble_sequences`` to concatenate the chunks into sequences.
    """
    packed_df = packing.pack_chunks(
        jobs.build_token_chunks(docs),
        jobs.SEQUENCE_LENGTH,
        packing.compute_num_shards(docs),
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def _stage_configs() -> dict[str, object]:
    """Return the settings that affect each stage's output, keyed by stage name."""
    return {
        "exact_dedup": jobs.DEDUP_KEEP_STRATEGY,
        "simhash_near_dedup": (jobs.SHINGLE_SIZE, jobs.MAX_HAMMING_DISTANCE),
        "mixing": jobs.RECIPE,
        "packing": (jobs.TOKENIZER_FILE, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LENGTH),
    }


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and publish each result under its stage name.

    A rerun with the same ``output_dir`` skips stages that already completed with the same input and settings, so an
    interrupted run resumes and a new recipe reruns only mixing and packing. Results go to scratch storage by default.
    """
    warehouse = Warehouse(spark, output_dir, owner="corpus_pipeline")
    docs, fingerprint = jobs.read_table(spark, sf_dir, "documents"), input_fingerprint(
        spark, sf_dir, "documents"
    )
    for name, stage in STAGES:
        fingerprint = f"{fingerprint}; {name} with {_stage_configs().get(name)}"
        warehouse.run_step(
            name,
            fingerprint,
            lambda commit: commit.replace(name, stage(spark, docs, sf_dir)),
        )
        docs = warehouse.read(name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn documents into packed training sequences and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="the folder for the stages' results; a rerun resumes from it"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(arguments)
    spark = build_session(options.master)
    run(spark, options.data_dir, options.output_dir)
    count_table_rows(
        Warehouse(spark, options.output_dir), [name for name, _ in STAGES], "stage"
    ).show()


if __name__ == "__main__":
    main()
