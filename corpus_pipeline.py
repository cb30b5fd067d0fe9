"""Corpus preprocessing: language filtering, near-deduplication, substring deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.llm.bpe import ENCODING_DIGESTS, encode_texts
from kumopost.llm.decontamination import find_contamination
from kumopost.llm.language import UNDETERMINED, fit_language_model, identify_languages
from kumopost.llm.near_duplicates import drop_near_duplicates
from kumopost.llm.queries import WORD_TOKENIZER
from kumopost.llm.repeats import remove_repeats
from kumopost.llm.vocabulary import resolve_tokenizer_path
from kumopost.sources.files import Files
from kumopost.sources.tables import table_path
from kumopost.sources.workspace import resolve_output_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Text matching no language scores a baseline of 1 / n_languages. A match must beat it by this fraction of 1 - baseline.
LANGUAGE_MARGIN = 0.08

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_columns(stage: Stage) -> Stage:
    """Drop the columns a stage adds. Input columns outside `COLUMNS` are temporarily aliased to avoid collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in COLUMNS else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language.

    Texts that are null, empty or have no letters are dropped; a null label alone does not exclude a row. Scoring uses
    all n-grams regardless of text length, and the threshold is inclusive. Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    baseline = 1 / max(2, len(model.languages))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= baseline + LANGUAGE_MARGIN * (1 - baseline)
    )
    return identify_languages(docs, model).filter(is_known)


@_preserve_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the smallest id in each cluster.

    The threshold is inclusive and texts are never truncated. Duplicate rows are reduced to one. Rows with null or
    blank text or a null id never match, so they are retained.
    """
    return drop_near_duplicates(docs)


@_preserve_columns
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and recompute `n_chars`.

    Documents reduced to whitespace are dropped. Unmodified documents are retained, even if null or empty.
    Texts are searched in full. Rows with the same id, including duplicate rows, are not matched against each other.
    """
    deduped_df = remove_repeats(docs, whole_characters=True)
    is_unchanged = F.col("n_removed") == 0
    remaining_text = F.col("kept").cast("string")
    updates = {
        "text": remaining_text,
        "n_chars": F.length(remaining_text).cast("bigint"),
    }
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in updates.items()
    }
    return deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S")).withColumns(
        updates
    )


@_preserve_columns
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, regardless of position or text length.

    Null and empty texts are retained. Rows are checked independently, so null ids and duplicate ids or rows are safe.
    """
    return find_contamination(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark"))
    ).filter("n_hit = 0")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `token_ids`, the token count and digests of the ids and the decoded text.

    Null text is treated as empty (no tokens) and nothing is truncated. Emits one row per input row, even duplicates.
    """
    encoded_df = encode_texts(docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True)
    return encoded_df.selectExpr("doc_id", *ENCODING_DIGESTS, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet under `out_dir`.

    An interrupted run resumes after its last completed stage when given the same `out_dir`, so
    use a new `out_dir` for new input.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    files = Files(spark, resolve_output_dir(spark, out_dir))
    for name, stage in STAGES:
        if not files.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{files.folder}/{attempt_dir}")
            files.create_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(f"{files.folder}/{files.read_text(f'{name}.done')}")
    return docs
