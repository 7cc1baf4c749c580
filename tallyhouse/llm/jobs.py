"""Jobs that run each corpus operator on its full input table with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    exact_dedup,
    html_extraction,
    language_id,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    simhash,
)
from tallyhouse.llm.tokenizing import read_tokenizer
from tallyhouse.llm.url_filter import UrlRule, classify_urls
from tallyhouse.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

# Ids increase over time, so keeping the largest id keeps the latest duplicate.
DEDUP_KEEP_STRATEGY = "largest"

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

RECIPE = mixing.MixtureConfig(
    domain_of_source={
        **dict.fromkeys(["src1", "src2", "src3"], "books"),
        **dict.fromkeys(["src4", "src5", "src6", "src7"], "news"),
    },
    domain_weights={"web": 5, "books": 2.5, "news": 2.5},
    language_weights={"en": 3},
    budget_share=0.8,
    max_epochs=2,
    seed=42,
)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096

PSEUDONYM_KEY_CONF = "spark.tallyhouse.pseudonym.secret"
# Insecure: anyone can reverse pseudonyms generated with this key. It only exists so demo runs need no configuration.
_DEMO_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def held_out() -> Column:
    """Return a predicate for the 25% holdout split excluded from language ID training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.fit_language_model(docs.where(~held_out()))


def build_token_chunks(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_chunk(
        docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return exact_dedup.mark_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_STRATEGY
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging holdout rows so that accuracy can be evaluated."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language_id.predict_language(train_language_model(docs))
    predictions_df = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("language")
    )
    return predictions_df.select("doc_id", "held_out", "language.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and first and last start offsets of its pinned detections."""
    pinned_detections = F.filter("detections", lambda detection: detection["pinned"])
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(pinned_detections).cast("bigint").alias("n_base"),
        F.array_min(pinned_detections["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(pinned_detections["first_word"]).cast("bigint").alias("last_word"),
        F.array_join(licenses.distinct_labels(pinned_detections), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's position in the link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_SIZE, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic layouts built from a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    model = html_extraction.fit_extractor(
        html_extraction.generate_labelled_pages(pages)
    )
    return html_extraction.extract_main_text(pages, model).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mixture defined by ``RECIPE``."""
    mixture_df = mixing.mix_sources(read_table(spark, data_dir, "documents"), RECIPE)
    return mixture_df.select(
        "row.doc_id", "domain", "row.lang", "row.source", "n_tokens", "epoch", "turn"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum replacing its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = (
        build_token_chunks(docs)
        .withColumn("ids", F.crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )
    return packing.pack_chunks(
        chunks_df, SEQUENCE_LENGTH, packing.compute_num_shards(docs)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.tallyhouse.pseudonym.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so the pseudonyms use a public key and protect nothing",
            PSEUDONYM_KEY_CONF,
        )
    return pii.pseudonymize(
        read_table(spark, data_dir, "documents"), key or _DEMO_KEY
    ).select(
        "doc_id",
        "text",
        F.size("findings").cast("bigint").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("findings.kind")), ",").alias(
            "kinds"
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its pass/fail results under the base and standard policies."""
    evaluated_df = quality.apply_policy(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        F.array_join("reasons", ",").alias("reasons"),
    )
