"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from datetime import date

import numpy as np
import pytest

from talkgauge import schemas
from talkgauge.operators import sketches
from talkgauge.plans import events, tags
from talkgauge.plans.events_sql import DECODED_RECORDS
from talkgauge.plans.shared_sql import TAGS, utc
from tests.support import (
    assert_same_rows,
    make_timestamp,
    to_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_median_position_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"SELECT tag, list(chunk_no) FROM {TAGS} WHERE chunk_no IS NOT NULL GROUP BY tag"
    positions_by_tag = dict(to_sorted_rows(run_sql(data_dir, sql)))
    estimates = tags.approx_tag_median_position(spark, data_dir).collect()
    assert {row.tag: row.n for row in estimates} == {
        tag: len(chunk_nos) for tag, chunk_nos in positions_by_tag.items()
    }
    for tag, _, median in estimates:
        positions = np.array(positions_by_tag[tag])
        assert min((positions <= median).mean(), (positions >= median).mean()) >= 0.49


def test_approx_top_tags_reports_all_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        to_sorted_rows(
            run_sql(data_dir, f"SELECT tag, count(*) FROM {TAGS} GROUP BY tag")
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = tags.approx_top_tags(spark, data_dir).collect()
    assert {tag for tag, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.tag for row in heavy_hitters
    }
    for tag, estimate, n_total in heavy_hitters:
        assert n_total == total and exact_counts[tag] >= 0.003 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    tag_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 150 = 1 THEN 'minor' ELSE string(id) END AS entities"
    heavy_hitters = sketches.approx_frequent_tags(
        spark.range(600_000).selectExpr(tag_expr)
    ).collect()
    estimates = {row.tag: row.n_estimate for row in heavy_hitters}
    assert estimates == pytest.approx({"": 200_000, "minor": 4000}, abs=600)


def test_unique_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(day, 'all'), count(*), count(DISTINCT chunk_no), count(DISTINCT doc_id),
            count(DISTINCT entities) FILTER (length(entities) <= 256)
        FROM (SELECT *, {utc("ts")}::DATE::VARCHAR AS day FROM entity_index WHERE ts IS NOT NULL)
        GROUP BY ROLLUP (day)"""
    estimates = to_sorted_rows(tags.approx_unique_counts(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(spark):
    rows = [
        (day, make_timestamp(days=day), 0, "", tag)
        for day in range(4)
        for tag in ("always", f"day {day}")
    ]
    daily_sketches_df = sketches.daily_sketches(
        table(spark, schemas.ENTITY_RESULTS, rows)
    )
    range_counts_df = sketches.unique_counts_between(
        daily_sketches_df, date(2024, 6, 21), date(2024, 6, 22), "middle"
    )
    assert_same_rows(range_counts_df, [("middle", 4, 1, 2, 3)])


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT topic, {utc("appended_at")}::DATE, list((epoch_us(appended_at) - epoch_us(ts)) / 1000)
        FROM {DECODED_RECORDS} WHERE ts IS NOT NULL GROUP BY ALL"""
    exact_lags = {
        (topic, day): np.array(lags)
        for topic, day, lags in to_sorted_rows(run_sql(data_dir, sql))
    }
    estimates = events.approx_delivery_lag(spark, data_dir).collect()
    assert len(estimates) == len(exact_lags)
    for topic, day, n, n_slow, *quantiles in estimates:
        lags = exact_lags[topic, day]
        assert (n, n_slow) == (len(lags), (lags > 30_000).sum())
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (lags <= lag).mean() >= probability - 0.005 and (
                lags < lag
            ).mean() <= probability + 0.005
