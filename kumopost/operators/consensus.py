"""Cross-site consensus: frequent titles, majority answers and site trust scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.articles import parse_pairs_with_counts
from kumopost.operators.joins import skew_join, broadcast_or_skew_join
from kumopost.operators.links import find_first_links
from kumopost.operators.quiz import get_linked_pages
from kumopost.rules import QUIZ_RULES, QuizRules
from kumopost.sources.workspace import materialize, scratch_tables

_QUIZ_KEY = ["target_date", "title"]


def claims(
    requests: DataFrame, snapshots: DataFrame, rules: QuizRules = QUIZ_RULES
) -> DataFrame:
    """Extract distinct (`base_url`, `target_date`, `title`, `answer`) claims from the requests' linked articles."""
    links = materialize(
        find_first_links(requests, snapshots, rules)
        .select("base_url", "target_date", "url")
        .distinct()
    )
    pairs = parse_pairs_with_counts(
        get_linked_pages(links, snapshots).select("url", "html"), rules
    )
    return (
        skew_join(links, pairs, "url")
        .select("base_url", *_QUIZ_KEY, "answer")
        .distinct()
    )


def get_majority_answers(site_claims: DataFrame) -> DataFrame:
    """Return the answer reported by the most sites for each quiz, with site and answer counts.

    Ties go to the smallest answer. Grouping sets count by answer and by site in one pass.
    """
    votes = site_claims.groupingSets(
        [[*_QUIZ_KEY, "answer"], [*_QUIZ_KEY, "base_url"]],
        *_QUIZ_KEY,
        "answer",
        "base_url"
    ).count()
    agg_exprs = (
        "min(IF(answer IS NULL, NULL, struct(-count AS rank, answer))) AS best",
        "count(base_url) AS n_sites",
        "count(answer) AS n_answers",
    )
    return (
        votes.groupBy(*_QUIZ_KEY)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *_QUIZ_KEY, "best.answer", "-best.rank AS n_agree", "n_sites", "n_answers"
        )
    )


def compute_site_trust(site_claims: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively compute each site's trust score: the mean trust-weighted vote share of its answers.

    All scores start at 1 and are updated synchronously. Quizzes reported by only one site carry no
    information about agreement and are excluded.
    """
    encoded_claims = _encode_shared_claims(site_claims)
    votes = encoded_claims.select("site_id", "quiz_id", "answer_id")
    n_sites, n_answers = votes.select(
        F.count_distinct("site_id"), F.count_distinct("answer_id")
    ).first()
    weighted_votes = votes.withColumn("trust", F.lit(1.0))
    trust = weighted_votes.select("site_id", "trust").distinct()
    with scratch_tables(votes.sparkSession) as checkpoint:
        for _ in range(iterations):
            answer_weights = weighted_votes.groupBy("answer_id").agg(
                F.sum("trust").alias("behind")
            )
            quiz_weights = weighted_votes.groupBy("quiz_id").agg(
                F.sum("trust").alias("total")
            )
            scored_votes = broadcast_or_skew_join(
                broadcast_or_skew_join(votes, answer_weights, "answer_id", n_answers),
                quiz_weights,
                "quiz_id",
                n_answers,
            )
            trust = checkpoint(
                scored_votes.groupBy("site_id").agg(
                    F.expr("avg(behind / total) AS trust")
                )
            )
            weighted_votes = broadcast_or_skew_join(votes, trust, "site_id", n_sites)
        trust = materialize(trust)
    sites = encoded_claims.groupBy("site_id", "base_url").agg(
        F.count("*").alias("n_claims")
    )
    return sites.join(trust, "site_id").drop("site_id")


def _encode_shared_claims(site_claims: DataFrame) -> DataFrame:
    """Keep claims on quizzes reported by multiple sites, encoding strings as ids to shrink each iteration's shuffle."""
    claims_with_ids = materialize(
        site_claims.withColumn("id", F.monotonically_increasing_id())
    )
    quizzes = (
        claims_with_ids.groupBy(*_QUIZ_KEY)
        .agg(
            F.min("id").alias("quiz_id"),
            F.expr("min(base_url) < max(base_url) AS shared"),
        )
        .filter("shared")
    )
    answers = claims_with_ids.groupBy(*_QUIZ_KEY, "answer").agg(
        F.min("id").alias("answer_id")
    )
    sites = claims_with_ids.groupBy("base_url").agg(F.min("id").alias("site_id"))
    encoded_claims = skew_join(
        skew_join(
            skew_join(claims_with_ids, quizzes, _QUIZ_KEY),
            answers,
            [*_QUIZ_KEY, "answer"],
        ),
        sites,
        "base_url",
    )
    return materialize(
        encoded_claims.select("base_url", "site_id", "quiz_id", "answer_id")
    )


def find_frequent_titles(pairs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return titles that account for at least `min_share` of all pairs, with exact counts weighted by `n_copies`."""
    counts = materialize(pairs.groupBy("title").agg(F.sum("n_copies").alias("n_pairs")))
    return counts.filter(
        F.col("n_pairs") / counts.select(F.sum("n_pairs")).scalar() >= min_share
    )
