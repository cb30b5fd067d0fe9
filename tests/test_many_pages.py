"""A task's Python memory usage does not grow with its page count. The site and its labels are synthetic."""

import tracemalloc
import uuid
from datetime import date

import pyarrow as pa
import pytest

from kumopost.functions.markup import outline
from kumopost.functions.page_parts import batch_by_size
from kumopost.operators.pages import with_outline
from kumopost.plans import learning
from kumopost.session import temporary_setting
from tests.support.tables import assert_same_rows, at, write_tables
from tests.test_broken_pages import measure_peak_memory

SITE = "https://many.example"
FETCHED_AT = at(date(2025, 1, 5))
HEADLINE = "별콩 행운퀴즈 정답"
QUIZ_TITLE = "가나다 이벤트"
PROSE = "가나 다라 마바한다."
N_PAGES, MAX_TASK_BYTES = 1000, 24 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def article(page_id):
    story = f"<div class=story>{f'<p>{PROSE}</p>' * 150}<p><b>{QUIZ_TITLE}<br>정답 - {page_id}</b></p></div>"
    return f"<title>{HEADLINE} | 신문</title><body><h1>{HEADLINE}</h1>{story}</body>"


def write_site(data_dir, head=""):
    snapshots = [
        (f"{SITE}/{page_id}", head + article(page_id), 200, FETCHED_AT)
        for page_id in range(N_PAGES)
    ]
    examples = [(QUIZ_TITLE, "title"), ("정답 - 1", "answer"), (PROSE, "noise")] * 20
    labels = [
        (label_id, *example, FETCHED_AT) for label_id, example in enumerate(examples)
    ]
    return write_tables(data_dir, snapshots=snapshots, segment_labels=labels)


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("many"))


@pytest.fixture
def no_batch_limit(spark):
    """Unset any Arrow batch size limit that an earlier job left in the session."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.fixture
def task_peaks(spark, monkeypatch, tmp_path):
    """Shuffle all pages into one partition and yield a function listing each completed Python task's peak memory."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            # Arrow imports pandas on a worker's first array. Trigger that now to exclude it from the measurement.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(batches)
                (tmp_path / uuid.uuid4().hex).write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "1"):
        yield lambda: [int(path.read_text()) for path in tmp_path.iterdir()]


def test_outline_text_counts_towards_batch_size():
    # Whitespace is included in the outline's text, but not in any of its lines.
    outlines = (outline(" " * 100_000) for _ in range(200))
    batch_sizes = []
    assert (
        measure_peak_memory(
            lambda: batch_sizes.extend(map(len, batch_by_size(outlines)))
        )
        < 4 << 20
    )
    assert sum(batch_sizes) == 200


def test_learns_selectors_from_many_pages_in_bounded_memory(
    spark, site_dir, task_peaks
):
    expected = {"title": "h1", "body": "div.story", "answer": "b"}
    assert_same_rows(
        learning.learned_site_selectors(spark, site_dir),
        [
            (SITE, "div.story b", role, selector, N_PAGES, 1.0, FETCHED_AT)
            for role, selector in expected.items()
        ],
    )
    assert max(task_peaks()) < MAX_TASK_BYTES


def test_extracts_answers_from_many_pages_in_bounded_memory(
    spark, site_dir, task_peaks
):
    assert_same_rows(
        learning.learned_selector_answers(spark, site_dir),
        [
            (f"{SITE}/{page_id}", HEADLINE, 1, QUIZ_TITLE, str(page_id))
            for page_id in range(N_PAGES)
        ],
    )
    assert max(task_peaks()) < MAX_TASK_BYTES


def test_extracts_answers_from_large_pages_in_bounded_memory(
    spark, tmp_path_factory, task_peaks, no_batch_limit
):
    # A script adds nothing to the parsed output, so only the raw HTML uses extra memory.
    large_pages_dir = write_site(
        tmp_path_factory.mktemp("long"), head=f"<script>{'n++;' * 12_000}</script>"
    )
    assert_same_rows(
        learning.learned_selector_answers(spark, large_pages_dir),
        [
            (f"{SITE}/{page_id}", HEADLINE, 1, QUIZ_TITLE, str(page_id))
            for page_id in range(N_PAGES)
        ],
    )
    assert max(task_peaks()) < MAX_TASK_BYTES


def test_parsing_preserves_session_batch_limit(spark, no_batch_limit):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1000b")
    assert with_outline(spark.sql("SELECT '<p>one</p>' AS html")).first().text == b"one"
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000b"
