"""Test approximate profiling statistics against exact SQL results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.profiling import queries, sketches
from quotelake.profiling.sampling import sample_per_symbol
from quotelake.sources import sql
from quotelake.sources.dataset import read_table
from quotelake.sources.stored import stored_bars
from tests.building import values
from tests.comparing import run_sql


def query_exact_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


@pytest.fixture(params=["awkward_data", "large_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    query = """
        SELECT period, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, bar_ts::DATE))
        FROM feed_bars, unnest([strftime(received_at, '%Y-%m-%d'), strftime(received_at, '%Y-%m'), 'all']) p(period)
        WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL GROUP BY period ORDER BY period"""
    estimates = values(queries.approx_feed_cardinality(spark, folder))
    for estimate, expected in zip(
        estimates, query_exact_rows(folder, query), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_daily_sketches_estimate_cardinality_for_arbitrary_date_range(
    spark, medium_data
):
    daily_df = sketches.daily_feed_sketches(read_table(spark, medium_data, "feed_bars"))
    estimate = sketches.estimate_cardinality(
        daily_df.where(F.col("day").between(date(2025, 6, 20), date(2025, 7, 9)))
    )
    query = """
        SELECT DISTINCT symbol, bar_ts::DATE FROM feed_bars
        WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL AND received_at::DATE BETWEEN '2025-06-20' AND '2025-07-09'"""
    assert estimate.first().bars == pytest.approx(
        len(query_exact_rows(medium_data, query)), rel=0.05
    )


def test_approx_quantiles_are_stored_values_within_rank_tolerance(spark, folder):
    query = f"""
        SELECT date_trunc('month', trade_date)::DATE, name, list(value ORDER BY value)
        FROM (UNPIVOT stock_prices ON {sql.measure_columns}) WHERE isfinite(value) GROUP BY ALL"""
    groups = {
        (month, name): np.array(sorted_values)
        for month, name, sorted_values in query_exact_rows(folder, query)
    }
    rows = queries.approx_measure_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(groups)
    for month, name, percentile, count, estimate in rows:
        ranks = np.flatnonzero(groups[month, name] == estimate) + 1
        assert count == len(groups[month, name])
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_approx_heavy_symbols_finds_all_heavy_hitters(spark, folder):
    query = f"""
        WITH {sql.requests}, mentions AS (
            SELECT 'feed' AS origin, symbol FROM feed_bars WHERE symbol IS NOT NULL
            UNION ALL SELECT 'requests', symbol FROM tickers)
        SELECT origin, symbol, count(*) AS mentions, (sum(count(*)) OVER (PARTITION BY origin))::BIGINT AS total
        FROM mentions GROUP BY origin, symbol QUALIFY count(*) * 200 >= total ORDER BY origin, symbol"""
    assert values(queries.approx_heavy_symbols(spark, folder)) == query_exact_rows(
        folder, query
    )


def test_sample_is_uniform_and_weights_sum_to_row_counts(spark, folder):
    query = f"""
        WITH {sql.stored_bars_cte}
        SELECT symbol, list(trade_date ORDER BY trade_date) FROM stored_bars GROUP BY symbol"""
    dates = dict(query_exact_rows(folder, query))
    sample = queries.notebook_sample(spark, folder).toPandas().sort_values("trade_date")
    assert sample.groupby("symbol")["weight"].sum().to_dict() == pytest.approx(
        {s: len(dates[s]) for s in dates}
    )
    for symbol, symbol_sample in sample.groupby("symbol"):
        assert list(symbol_sample["draw_no"]) == list(
            range(1, min(10, len(dates[symbol])) + 1)
        )
        assert symbol_sample["trade_date"].is_unique
    relative_ranks = [
        (dates[row.symbol].index(row.trade_date) + 0.5) / len(dates[row.symbol])
        for row in sample.itertuples()
    ]
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_data):
    def get_sampled_keys(bars, seed):
        return values(sample_per_symbol(bars, 3, seed), "symbol", "trade_date")

    bars = stored_bars(spark, small_data)
    assert (
        get_sampled_keys(bars, 1)
        == get_sampled_keys(bars.repartition(7), 1)
        != get_sampled_keys(bars, 2)
    )
