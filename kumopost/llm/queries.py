"""Jobs that run the corpus operators on a data directory. Each reads full tables and returns a flat report."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.llm.bpe import ENCODING_DIGESTS, encode_texts
from kumopost.llm.clustering import KMeansConfig, cluster_embeddings
from kumopost.llm.collocations import PhraseRules, mine_collocations
from kumopost.llm.decontamination import find_contamination
from kumopost.llm.embedding_duplicates import (
    CosineSearchConfig,
    embedding_duplicate_groups,
)
from kumopost.llm.language import fit_language_model, identify_languages
from kumopost.llm.license_templates import TEMPLATES, read_templates
from kumopost.llm.licenses import scan_licenses
from kumopost.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from kumopost.llm.repeats import remove_repeats
from kumopost.llm.token_counts import count_tokens
from kumopost.llm.url_filter import classify_urls
from kumopost.llm.vocabulary import resolve_tokenizer_path
from kumopost.llm.warc import ArchiveLayout, read_warc, write_warc
from kumopost.operators.joins import skew_join
from kumopost.sources.tables import table_path
from kumopost.sources.workspace import materialize, resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Crawl allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each page's record metadata.

    For a revisit record, the payload size and referenced page come from the record that it refers to.
    """
    warc_dir = f"{resolve_output_dir(spark, out_dir)}/warc"
    write_warc(_read(spark, data_dir, "pages"), warc_dir, layout)
    records = materialize(
        read_warc(spark, warc_dir)
        .withColumn("size", F.length("payload"))
        .drop("payload", "url")
    )
    responses = records.filter("size IS NOT NULL").selectExpr(
        "record_id AS holder", "bigint(size) AS payload_bytes"
    )
    resolved = skew_join(
        records.withColumn("holder", F.coalesce("refers_to_record", "record_id")),
        responses,
        "holder",
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    documents = _read(spark, data_dir, "documents")
    token_counts = count_tokens(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_licenses(
    spark: SparkSession, data_dir: str, *, more_templates: str | None = None
) -> DataFrame:
    """Return every license text or notice in each document, with its span and matched text, or nulls if it has none.

    `more_templates` is the path to a Parquet table of extra templates, such as the full texts of long licenses.
    """
    extra_templates = (
        read_templates(spark.read.parquet(more_templates)) if more_templates else []
    )
    scanned = scan_licenses(
        _read(spark, data_dir, "documents"), [*TEMPLATES, *extra_templates]
    )
    matched_text = F.expr(
        "string(substring(binary(text), first_byte + 1, end_byte - first_byte))"
    )
    return (
        scanned.select("doc_id", "text", F.inline_outer("licenses"))
        .withColumn("wording", matched_text)
        .drop("text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    documents = _read(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document. Return removal counts and a digest of the remaining text."""
    return remove_repeats(_read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_encodings(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of both results."""
    documents = _read(spark, data_dir, "documents")
    encoded = encode_texts(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), decode=True
    )
    return encoded.selectExpr("doc_id", *ENCODING_DIGESTS)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from `URL_RULES`. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    classified = classify_urls(_read(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        _read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of those items' ids."""
    contamination = find_contamination(
        *(_read(spark, data_dir, table) for table in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, *, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return each language's top-scoring collocations, with the counts used to score them."""
    return mine_collocations(_read(spark, data_dir, "documents"), rules)


def near_duplicate_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    search: CosineSearchConfig = CosineSearchConfig(),
) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return embedding_duplicate_groups(_read(spark, data_dir, "embeddings"), search)


def embedding_clusters(
    spark: SparkSession, data_dir: str, *, kmeans: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Return each vector's cluster and squared distance, the cluster and total inertia, and a digest of the centroid."""
    clustering = cluster_embeddings(_read(spark, data_dir, "embeddings"), kmeans)
    inertia_by_cluster = dict(
        clustering.members.groupBy("cluster").sum("distance").collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster, 0)
        for cluster in range(len(clustering.centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.members.select(
        "*",
        F.lit(inertias)
        .cast("array<bigint>")[F.col("cluster")]
        .alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("bigint").alias("inertia"),
        F.lit(digests).cast("array<string>")[F.col("cluster")].alias("centroid_sha256"),
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
