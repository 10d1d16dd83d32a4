"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the output of the previous stage, and the data directory containing the
labelled corpus and the benchmark. All stages except the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from feedgauge.llm import queries
from feedgauge.llm.decontamination import drop_contaminated
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.simhash import drop_near_duplicates
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.session import make_temp_path, get_session
from feedgauge.sources.storage import StoragePath


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which scores only the text column.

    Null text is scored as empty, and ties are kept. If there are no labels, all rows are kept.
    """
    return queries.fit_quality_model(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster of near-duplicates.

    One row is kept even if ids are null or duplicated. Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and recompute ``n_chars`` for modified rows.

    Documents that lose all their words, such as duplicate rows, are dropped. Null, empty and short
    texts are kept.
    """
    wrapped = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("document")
    )
    cleaned = remove_repeated_passages(wrapped, queries.WINDOW_WORDS)
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, new_length).otherwise(
            columns["n_chars"]
        )
    return cleaned.filter("n_removed = 0 OR n_removed < n_words").select(
        *[column.alias(name) for name, column in columns.items()]
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, checking only the text column.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and their checksum.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-text token.
    """
    packed = pack_documents(
        docs,
        queries.get_tokenizer_path(),
        queries.END_OF_TEXT_ID,
        queries.SEQUENCE_TOKENS,
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and return the training sequences.

    Each stage is checkpointed as Parquet under ``output_dir`` (by default a new directory on shared
    storage) and read back by the next, so executor loss never recomputes a completed stage.
    Existing output raises an error unless ``resume`` is set to continue an interrupted run on the
    same input, in which case completed stages are loaded instead of recomputed.
    """
    output_dir = output_dir or make_temp_path(spark, "corpus")
    return spark.read.parquet(write_stages(spark, sf_dir, output_dir, resume))


def write_stages(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> str:
    """Write each stage as described in :func:`run` and return the last stage's output path."""
    output = StoragePath(spark, output_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = _resolve_stage_path(output, name) if resume else output / name
        if not (resume and stage_path.exists()):
            stage(spark, docs, sf_dir).write.parquet(str(stage_path))
        docs = spark.read.parquet(str(stage_path))
    return str(stage_path)


def _resolve_stage_path(output: StoragePath, name: str) -> StoragePath:
    """Return the first unused or completed path for a stage, leaving partial output untouched."""
    candidates = chain(
        [output / name], (output / f"{name}-attempt-{n}" for n in count(2))
    )
    return next(
        path for path in candidates if not path.exists() or (path / "_SUCCESS").exists()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the output of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="continue a stopped run there"
    )
    arguments = parser.parse_args()
    print(
        write_stages(get_session(), arguments.data, arguments.output, arguments.resume)
    )
