"""Predefined corpus queries that run each operator on a full table with the default settings.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``
as ``<name>.parquet``. Models train on a fixed split of the documents and mark the rest as
``held_out``, so every run doubles as an evaluation. The ``*_SQL`` constants are reference queries
in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
)

from feedgauge.llm.class_ngrams import ClassNgrams
from feedgauge.llm.decontamination import flag_contamination
from feedgauge.llm.embeddings import find_near_duplicate_vectors
from feedgauge.llm.frames import checkpoint_and_cleanup
from feedgauge.llm.language import LanguageModel
from feedgauge.llm.packing import bucket_by_length, tokenize_and_split
from feedgauge.llm.quality import QualityModel
from feedgauge.llm.simhash import find_near_duplicate_groups
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.llm.toxicity import (
    ToxicityModel,
    flag_by_language,
    fit_language_thresholds,
)
from feedgauge.llm.urls import apply_url_rules
from feedgauge.llm.word_classes import WordClasses
from feedgauge.sources.tables import create_parameter_table

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 35
MIN_COSINE = 0.9
SEQUENCE_TOKENS = 2048
END_OF_TEXT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in ``fold``, based on the CRC-32 of the id string. Null ids are in no fold."""
    assigned_fold = crc32(col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the default tokenizer's path in ``folder``, falling back to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(folder, TOKENIZER_NAME)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a class trigram model."""
    docs = read(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    classes = WordClasses.fit(docs.filter(~is_held_out))
    encoded = classes.encode(docs)
    scores = ClassNgrams.fit(classes, encoded.filter(~is_held_out)).score(encoded)
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


UNIGRAM_BASE_SCORES_SQL = r"""
WITH id_bits AS (
    SELECT doc_id, text, flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), folds AS (
    -- CRC-32, bit by bit: all ones to start and end with, and the polynomial in reflected form.
    SELECT doc_id, text, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) % 7 = 2 AS held_out
    FROM id_bits
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' '))
        AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, held_out, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    docs = read(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    labels = read(spark, data_dir, "labels").filter(~is_held_out)
    scored = checkpoint_and_cleanup(
        ToxicityModel.fit(docs, labels).score(docs).select("doc_id", "lang", "score")
    )
    flagged = flag_by_language(
        scored,
        fit_language_thresholds(scored, labels, TOXICITY_THRESHOLD),
        TOXICITY_THRESHOLD,
    )
    return flagged.select(
        "doc_id",
        is_held_out,
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "threshold",
        "flagged",
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read(spark, data_dir, "labels").filter(~held_out(3, 1))
    return QualityModel.fit(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high-quality prose."""
    scored = fit_quality_model(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", held_out(3, 1), "score", _predict_label(QUALITY_THRESHOLD)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and a hash of the kept words."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    kept_words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    digest = sha2(concat_ws(" ", kept_words), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(docs, WINDOW_WORDS)
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_REMOVAL_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead = {WINDOW_WORDS} AS whole,
        string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING)
), starts AS (
    SELECT doc_id, place, word, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"), MIN_COSINE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    column_types = dict.fromkeys(["host", "path", "verdict"], "string")
    return apply_url_rules(
        read(spark, data_dir, "pages"),
        create_parameter_table(spark, URL_RULES, column_types),
    )


URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT row_number() OVER () AS page_number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_number ORDER BY length(rule) DESC) = 1
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, replacing token ids with a checksum."""
    docs = read(spark, data_dir, "documents")
    chunks = tokenize_and_split(
        docs, get_tokenizer_path(), END_OF_TEXT_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return bucket_by_length(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and closest match."""
    docs, items = (read(spark, data_dir, table) for table in ("documents", "benchmark"))
    closest = array_min(arrays_zip("matches.distance", "matches.item_id"))
    return flag_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        closest["item_id"].alias("item_id"),
        closest["distance"].alias("distance"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
