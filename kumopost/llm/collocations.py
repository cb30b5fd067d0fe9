"""Mine collocations: phrases whose parts rarely occur separately. Counts are computed from a prefix-free parse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kumopost.llm.batches import utf8
from kumopost.llm.language import UNDETERMINED
from kumopost.llm.prefix_free import build_chunk_dictionary, count_phrases
from kumopost.operators.joins import skew_join
from kumopost.session import get_shuffle_partitions
from kumopost.sources.workspace import materialize, scratch_tables

SCORE_UNIT = 1_000_000
_KEY_COLUMNS = ["lang", "phrase"]
_LISTS_PER_MERGE = 16


@dataclass(frozen=True)
class PhraseRules:
    """Candidate phrase thresholds and the per-language output limit."""

    max_words: int = 3
    min_count: int = 10
    # Drop a candidate if a longer one containing it accounts for at least this percentage of its occurrences.
    nested_percent: int = 50
    per_language: int = 2000
    # Target chunk length. Shorter chunks deduplicate better but overlap more. Does not affect the result.
    chunk_words: int = 48

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.per_language, self.chunk_words) < 1
        ):
            raise ValueError(
                "a phrase needs two words, and the counts and lengths must be positive"
            )


def mine_collocations(
    documents: DataFrame,
    rules: PhraseRules = PhraseRules(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top phrases per language as `lang`, `rank` (1-based), `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts are ASCII-lowercased, split into pieces on `PIECE_DELIMITERS` and into words on spaces and tabs. `a` is the
    phrase's count within pieces, including overlaps, and `n` is its language's total word count. Each two-way split
    of a phrase has parts with counts `l` and `r`, and the exact score floor(`SCORE_UNIT` * a * a / (l * r)). The
    lowest-scoring split is used, with ties going to the leftmost. Phrases rank by score, then `a`, then byte order.

    A null language is treated as `und`. Null and empty texts have no words, and long texts are never truncated.
    Duplicate rows are each counted. Ids and all other columns are ignored, and empty input gives empty output.
    """
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED))
    texts = documents.select(utf8(language).alias("lang"), utf8(text_col).alias("text"))
    with scratch_tables(documents.sparkSession) as checkpoint:
        dictionary = checkpoint(
            build_chunk_dictionary(texts, rules.max_words, rules.chunk_words)
        )
        counts = checkpoint(count_phrases(dictionary, rules.max_words, rules.min_count))
        candidates = counts.selectExpr(
            *_KEY_COLUMNS, "count AS a", "split(phrase, ' ') AS words"
        ).filter("size(words) > 1")
        top_phrases = _top_n_per_language(
            _with_weakest_split(
                _drop_nested_phrases(candidates, rules.nested_percent), counts
            ),
            rules.per_language,
        )
        totals = dictionary.groupBy(F.expr("string(lang) AS lang")).agg(
            F.expr("sum(n_own * frequency) AS n")
        )
        return materialize(
            skew_join(top_phrases, totals, "lang").select(
                "lang", "rank", "phrase", "a", "l", "r", "n", "score"
            )
        )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates for which one longer phrase accounts for at least `nested_percent` percent of occurrences.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need checking.
    """
    subphrases_sql = "explode(transform(array(1, -1), side -> substring_index(phrase, ' ', side * (size(words) - 1))))"
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "lang", f"{subphrases_sql} AS phrase", "a"
    )
    max_extension_counts = subphrases.groupBy(*_KEY_COLUMNS).agg(
        F.max("a").alias("around")
    )
    return skew_join(candidates, max_extension_counts, _KEY_COLUMNS, "left").filter(
        f"around IS NULL OR 100 * around < {nested_percent} * a"
    )


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each candidate's lowest-scoring split. Its parts are at least as frequent, so all are in `counts`."""
    splits = candidates.selectExpr(
        *_KEY_COLUMNS,
        "a",
        "size(words) AS n_words",
        "explode(sequence(1, size(words) - 1)) AS k",
    )
    for count_col, n_words in (("l", "k"), ("r", "k - n_words")):
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {n_words})")
        )
        splits = skew_join(
            splits, counts.toDF("lang", "part", count_col), ["lang", "part"]
        )
    scored = splits.withColumn("score", F.expr(exact_score("a", "l", "r")))
    weakest_splits = scored.groupBy(*_KEY_COLUMNS, "a").agg(
        F.expr("min(struct(score, k, l, r)) AS cut")
    )
    return weakest_splits.select(*_KEY_COLUMNS, "a", "cut.l", "cut.r", "cut.score")


def exact_score(phrase_count: str, left_count: str, right_count: str) -> str:
    """Build the SQL expression for a split's score. Decimal arithmetic keeps it exact for counts below 10**16."""
    to_decimal = "CAST({} AS decimal(38, 0))".format
    return f"({to_decimal(phrase_count)} * {phrase_count} * {SCORE_UNIT}) DIV ({to_decimal(left_count)} * {right_count})"


def _top_n_per_language(phrases: DataFrame, n: int) -> DataFrame:
    """Return each language's top `n` phrases with their `rank`, ranking within hash buckets and merging in stages."""
    n_buckets = get_shuffle_partitions(phrases.sparkSession)
    order = (F.desc("score"), F.desc("a"), "phrase")
    while True:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*order)
        phrases = phrases.withColumn("rank", F.row_number().over(bucket_window)).filter(
            F.col("rank") <= n
        )
        if n_buckets == 1:
            return phrases.withColumn("rank", F.col("rank").cast("bigint"))
        n_buckets = -(-n_buckets // _LISTS_PER_MERGE)
