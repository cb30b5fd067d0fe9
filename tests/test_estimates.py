"""Tests that compare approximate and model-based jobs with exact values or held-out outcomes."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from kumopost.plans import charts, indicators, learning, pages
from kumopost.plans.feed_sql import ALL_BARS, BARS_LOOKBACK_SCAN, MEMBERS
from kumopost.plans.indicators_sql import GOLDEN_CROSS_EVENTS
from kumopost.plans.screen_sql import STOCK_SCREEN
from tests.support.plain_jobs import (
    KEYWORD,
    to_absolute_url,
    get_reference_jobs,
    site_of,
)
from tests.support.plain_pages import page_of
from tests.support.tables import (
    assert_same_rows,
    at,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)


def roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )


def reference_normalized_closes(data_dir):
    query = f"SELECT code, list(close ORDER BY trade_date) FROM ({BARS_LOOKBACK_SCAN}) GROUP BY code"
    lookbacks = run_sql(data_dir, query)
    closes = {
        code: np.array(values[-60:], float)
        for code, values in collect_tuples(lookbacks)
        if len(values) >= 60
    }
    return {
        code: (values - values.mean()) / values.std()
        for code, values in closes.items()
        if np.ptp(values) > 0
    }


def test_volume_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    query = f"""SELECT market, date_trunc('month', trade_date)::DATE, list(volume ORDER BY volume)
                 FROM ({ALL_BARS}) JOIN ({MEMBERS}) USING (code) WHERE volume IS NOT NULL GROUP BY ALL"""
    volumes = {
        (market, month): values
        for market, month, values in collect_tuples(run_sql(data_dir, query))
    }
    rows = collect_tuples(indicators.volume_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in volumes.items()
    )
    for market, month, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, volume in enumerate(volumes[market, month], 1)
                if volume == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_distinct_link_counts_are_within_five_percent(spark, data_dir):
    targets_by_day = defaultdict(set)
    for fetch in get_reference_jobs(data_dir).ok_fetches():
        for text, href in page_of(fetch["html"]).anchors:
            if href and KEYWORD in text:
                targets_by_day[fetch["fetched_at"].date()].add(
                    to_absolute_url(site_of(fetch["url"]), href)
                )
    rows = sorted(collect_tuples(pages.distinct_quiz_links(spark, data_dir)))
    cumulative_targets = set()
    assert [day for day, *_ in rows] == sorted(targets_by_day)
    for day, *estimates in rows:
        cumulative_targets |= targets_by_day[day]
        assert estimates == pytest.approx(
            [len(targets_by_day[day]), len(cumulative_targets)], rel=0.05, abs=2
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_similar_charts_approximate_exact_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    normalized = reference_normalized_closes(data_dir)
    rows = charts.similar_charts(spark, data_dir).collect()
    matches = {
        code for _, code, _ in collect_tuples(run_sql(data_dir, STOCK_SCREEN))
    } & normalized.keys()
    exact_scores = {
        code: {
            other: normalized[code] @ normalized[other] / 60
            for other in normalized
            if other != code
        }
        for code in matches
    }
    top5_cutoffs = {
        code: sorted(scores.values())[-5] for code, scores in exact_scores.items()
    }
    assert sorted(
        code for code, other in {row[:2] for row in rows} if code != other
    ) == sorted([*matches] * 5)
    assert [row.similarity for row in rows] == pytest.approx(
        [exact_scores[code][other] for code, other, _ in rows]
    )
    assert (
        np.mean([row.similarity >= top5_cutoffs[row.code] - 1e-9 for row in rows])
        >= 0.9
    )


def test_cluster_cost_is_close_to_best_of_ten_kmeans_runs(spark, large_dir):
    normalized = reference_normalized_closes(large_dir)
    clusters_pdf = charts.symbol_clusters(spark, large_dir).toPandas()
    points = np.stack(clusters_pdf.code.map(normalized))
    labels = clusters_pdf.cluster.to_numpy()

    def compute_squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_centroid_distances(assignments):
        return compute_squared_distances(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )

    def compute_kmeans_cost(seed):
        distances = compute_squared_distances(
            np.random.default_rng(seed).choice(points, 8, replace=False)
        )
        for _ in range(60):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_centroid_distances(labels)
    assert sorted(clusters_pdf.code) == sorted(normalized)
    assert set(labels) == set(range(8))
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert clusters_pdf.distance.sum() <= 1.15 * min(
        map(compute_kmeans_cost, range(10))
    )


def test_centroid_distances_are_correct_for_edge_case_charts(spark, odd_dir):
    normalized = reference_normalized_closes(odd_dir)
    clusters_pdf = charts.symbol_clusters(spark, odd_dir).toPandas()
    assert sorted(clusters_pdf.code) == sorted(normalized)
    for _, members_pdf in clusters_pdf.groupby("cluster"):
        points = np.stack(members_pdf.code.map(normalized))
        assert members_pdf.distance.to_numpy() == pytest.approx(
            ((points - points.mean(axis=0)) ** 2).sum(axis=1)
        )


def test_cross_model_holdout_auc_is_better_than_chance(spark, large_dir):
    labelled_pdf = (
        learning.cross_outcome_model(spark, large_dir)
        .where("gained IS NOT NULL")
        .toPandas()
    )
    assert len(labelled_pdf) >= 1000
    assert roc_auc(labelled_pdf.gained, labelled_pdf.p_gain) >= 0.55


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_cross_model_scores_every_holdout_cross(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT code, trade_date, later > close
        FROM (SELECT *, lead(close, 20) OVER (PARTITION BY code ORDER BY trade_date) AS later FROM ({ALL_BARS}))
        SEMI JOIN ({GOLDEN_CROSS_EVENTS}) USING (code, trade_date) WHERE trade_date >= '2024-10-01'
    """
    predictions_df = learning.cross_outcome_model(spark, data_dir).where(
        "p_gain BETWEEN 0 AND 1"
    )
    assert_same_rows(predictions_df.drop("p_gain"), run_sql(data_dir, expected_sql))


SPIKE_CASES = f"""
SELECT code, trade_date, if(count(volume) OVER ahead = 5, max(volume) OVER ahead >= 1000000, NULL) AS spiked,
       avg(volume) OVER (PARTITION BY code ORDER BY trade_date ROWS 19 PRECEDING) AS level
FROM ({ALL_BARS})
WINDOW ahead AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
QUALIFY volume < 1000000 AND level < 1000000 AND trade_date >= '2024-10-01'
"""


def test_spike_forecast_beats_constant_baseline_and_matches_average_volume_auc(
    spark, large_dir
):
    baseline_pdf = run_sql(large_dir, SPIKE_CASES).drop_columns("spiked").to_pandas()
    labelled_pdf = (
        learning.volume_spike_forecast(spark, large_dir)
        .where("spiked IS NOT NULL")
        .toPandas()
        .merge(baseline_pdf)
    )
    spiked = labelled_pdf.spiked.astype(float)
    assert (
        roc_auc(spiked, labelled_pdf.p_spike)
        >= roc_auc(spiked, labelled_pdf.level) - 0.01
    )
    assert ((labelled_pdf.p_spike - spiked) ** 2).mean() < spiked.var(ddof=0)


def test_spike_forecast_scores_every_low_volume_bar(spark, odd_dir):
    predictions_df = learning.volume_spike_forecast(spark, odd_dir).where(
        "p_spike BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions_df.drop("p_spike"),
        run_sql(odd_dir, SPIKE_CASES).drop_columns("level"),
    )


@pytest.mark.parametrize(
    "job", [learning.cross_outcome_model, learning.volume_spike_forecast]
)
def test_predictions_have_no_lookahead_bias(spark, sample_dir, tmp_path, job):
    cutoff_date = date(2024, 10, 4)
    truncated_bars = [
        tuple(bar.values())
        for bar in records(sample_dir, "bars")
        if bar["trade_date"] <= cutoff_date
    ]
    full_predictions, truncated_predictions = (
        {
            (code, day): probability
            for code, day, _, probability in job(spark, data_dir).collect()
            if day <= cutoff_date
        }
        for data_dir in (sample_dir, write_tables(tmp_path, bars=truncated_bars))
    )
    assert full_predictions
    assert truncated_predictions == pytest.approx(full_predictions, abs=1e-6)


def test_segment_classifier_is_accurate_on_holdout_labels(spark, sample_dir):
    labelled_pdf = learning.segment_classifier(spark, sample_dir).dropna().toPandas()
    assert (labelled_pdf.label == labelled_pdf.predicted).mean() >= 0.9


def test_every_holdout_text_is_classified_and_duplicates_get_the_same_class(
    spark, odd_dir
):
    labels = [
        label
        for label in records(odd_dir, "segment_labels")
        if label["text"] is not None
    ]
    texts = {
        label["label_id"]: label["text"]
        for label in labels
        if label["labeled_at"] >= at(date(2025, 2, 1))
    }
    rows = learning.segment_classifier(spark, odd_dir).collect()
    assert sorted(row.label_id for row in rows) == sorted(texts)
    assert {row.predicted for row in rows} <= {"title", "answer", "noise"}
    assert (
        len({(texts[row.label_id], row.predicted) for row in rows})
        == len(set(texts.values()))
        < len(rows)
    )


@pytest.mark.parametrize(
    "job", [learning.cross_outcome_model, learning.segment_classifier]
)
def test_saved_model_reproduces_fitted_model_predictions(
    spark, sample_dir, tmp_path, job
):
    with pytest.raises(FileNotFoundError):
        job(spark, sample_dir, refit=False, out_dir=tmp_path)
    predictions_df = job(spark, sample_dir, out_dir=tmp_path)
    assert_same_rows(
        job(spark, sample_dir, refit=False, out_dir=tmp_path), predictions_df
    )


def test_learns_selectors_before_and_after_site_redesign(spark, sample_dir, tmp_path):
    # Synthetic site with two layouts, neither of which matches the fixed selectors.
    layouts = (
        "<h3 class=top>{headline}</h3><div class=story><p>{prose}</p><p><b>{quiz}</b></p></div>",
        "<div class=lead>{headline}</div><main><p>{prose}</p><p><span class=hot>{quiz}</span></p></main>",
    )
    site, snapshots = "https://new.example", []
    for i in range(8):
        headline = f"{i + 1}월 5일 별콩 행운퀴즈 정답 모음"
        quiz = f"가나다 이벤트<br>정답 - {i}"
        body = layouts[i // 4].format(
            headline=headline, quiz=quiz, prose="가나 다라 마바한다. " * 9
        )
        html = f"<title>{headline} | 신문</title><body><nav><a href='/'>처음</a></nav>{body}<aside>어제 정답 - 0</aside></body>"
        snapshots.append((f"{site}/{i}", html, 200, at(date(2025, 1, i + 1))))
    labels = [tuple(label.values()) for label in records(sample_dir, "segment_labels")]
    data_dir = write_tables(tmp_path, snapshots=snapshots, segment_labels=labels)

    expected = {
        "title": ("h3.top", "div.lead"),
        "body": ("div.story", "main"),
        "answer": ("b", "span.hot"),
    }
    assert_same_rows(
        learning.learned_site_selectors(spark, data_dir).drop("layout", "last_seen_at"),
        [
            (site, role, selector, 4, 1.0)
            for role, selectors in expected.items()
            for selector in selectors
        ],
    )
    assert pages.pair_titles_answers(spark, data_dir).isEmpty()
    assert_same_rows(
        learning.learned_selector_answers(spark, data_dir),
        [
            (
                f"{site}/{n}",
                f"{n + 1}월 5일 별콩 행운퀴즈 정답 모음",
                1,
                "가나다 이벤트",
                str(n),
            )
            for n in range(8)
        ],
    )


def test_learns_selectors_when_redesign_swaps_tag_roles(spark, sample_dir, tmp_path):
    # Synthetic site whose bylines and answers swap tags after twelve pages.
    snapshots = []
    for i in range(20):
        byline_tag, answer_tag = ("b", "strong") if i < 12 else ("strong", "b")
        quiz = f"<p><{answer_tag}>가나다 이벤트<br>정답 - {i}</{answer_tag}></p>"
        story = f"<div class=story><p><{byline_tag}>가나다 기자</{byline_tag}></p><p>{'가나 다라 마바한다. ' * 9}</p>{quiz}</div>"
        html = f"<title>별콩 행운퀴즈 정답 | 신문</title><body><h1>별콩 행운퀴즈 정답</h1>{story}</body>"
        snapshots.append((f"https://new.example/{i}", html, 200, at(date(2025, 1, 5))))
    snapshots.append(
        (
            "https://deep.example/",
            "<p>some words of a paragraph" * 20_000,
            200,
            at(date(2025, 1, 5)),
        )
    )
    unclosed_html = (
        "<strong>가나다 이벤트<br>정답 - 20</strong>"
        + "<strong>some words in bold " * 20_000
    )
    snapshots.append(
        ("https://deep.example/bold", unclosed_html, 200, at(date(2025, 1, 5)))
    )
    labels = [tuple(label.values()) for label in records(sample_dir, "segment_labels")]
    data_dir = write_tables(tmp_path, snapshots=snapshots, segment_labels=labels)
    assert_same_rows(
        learning.learned_site_selectors(spark, data_dir).where("role = 'answer'")[
            "layout", "selector", "n_pages"
        ],
        [("div.story strong", "strong", 12), ("div.story b", "b", 8)],
    )
    answers_df = learning.learned_selector_answers(spark, data_dir).select(
        "title", "answer"
    )
    assert_same_rows(answers_df, [("가나다 이벤트", str(i)) for i in range(21)])


def test_learned_selectors_have_high_recall_against_fixed_selectors(spark, sample_dir):
    fixed_pairs = {
        (url, title, answer)
        for url, _, title, answer in get_reference_jobs(
            sample_dir
        ).pair_titles_answers()
    }
    learned_pairs = set(
        collect_tuples(
            learning.learned_selector_answers(spark, sample_dir).select(
                "url", "title", "answer"
            )
        )
    )
    assert len(fixed_pairs & learned_pairs) >= 0.9 * len(fixed_pairs)
