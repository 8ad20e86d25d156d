"""Test the models against brute-force NumPy implementations, and against baselines on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotelake.models import factors, queries
from quotelake.models.clusters import cluster_symbols
from quotelake.models.factors import common_factors
from quotelake.models.features import COMMIT_PROPERTY, TAG_PROPERTY, write_feature_table
from quotelake.models.neighbors import fit_cell_centroids, nearest_symbols
from quotelake.models.vectors import ReturnVectors
from quotelake.models.volume import VolumeModel
from quotelake.operators.frames import create_local_dataframe
from quotelake.sources import sql
from quotelake.sources.stored import stored_bars
from quotelake.storage import materialize
from quotelake.versioning import sql as versioning_sql
from quotelake.versioning.history import History
from tests.building import MONDAY, bar, quotes, values
from tests.comparing import run_sql


def load_normalized_returns(data_dir):
    """Load L2-normalized returns as a matrix with one row per symbol and one column per trade date."""
    query = f"""
        WITH {sql.stored_bars_cte}
        SELECT symbol, trade_date, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS gain
        FROM stored_bars WHERE isfinite(adj_close) AND adj_close > 0"""
    matrix = (
        run_sql(data_dir, query)
        .to_pandas()
        .pivot(index="symbol", columns="trade_date", values="gain")
    )
    matrix = (
        matrix[(matrix.count(axis=1) >= 20) & matrix.any(axis=1)]
        .dropna(axis=1, how="all")
        .fillna(0)
    )
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


@pytest.fixture(params=["awkward_data", "large_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def twins(spark):
    """Build duplicate return vectors: 40 symbols share one, two share another, and one has a constant price."""
    periods = {f"A{i}": 2 for i in range(40)} | {"B0": 3, "B1": 3, "FLAT": 1}
    bars = (
        bar(symbol, MONDAY + timedelta(day), adj_close=1.0 + day % period)
        for symbol, period in periods.items()
        for day in range(22)
    )
    return ReturnVectors.of(quotes(spark, *bars))


def assert_good_neighbors(result, matrix):
    actual = result.toPandas().sort_values(["symbol", "place"])
    similarity = matrix.to_numpy() @ matrix.to_numpy().T
    np.fill_diagonal(similarity, -np.inf)
    rows, columns = (
        matrix.index.get_indexer(actual[name]) for name in ("symbol", "neighbor")
    )
    assert list(actual["place"]) == [1, 2, 3, 4, 5] * len(matrix)
    assert not actual.duplicated(["symbol", "neighbor"]).any()
    np.testing.assert_allclose(
        actual["similarity"], similarity[rows, columns], atol=1e-6
    )
    exact_top_similarities = -np.sort(-similarity, axis=1)[rows, actual["place"] - 1]
    assert np.mean(actual["similarity"] >= exact_top_similarities - 0.02) >= 0.9


def test_approximate_neighbors_are_close_to_exact(spark, folder):
    assert_good_neighbors(
        queries.approx_correlated_symbols(spark, folder),
        load_normalized_returns(folder),
    )


def test_neighbors_are_found_across_blocks_of_oversized_cell(spark, medium_data):
    result = nearest_symbols(
        ReturnVectors.of(stored_bars(spark, medium_data)), block_size=16
    )
    assert_good_neighbors(result, load_normalized_returns(medium_data))


def test_duplicate_vectors_are_each_others_nearest_neighbors(twins):
    neighbors = nearest_symbols(twins).toPandas()
    assert len(neighbors) == 42 * 5
    assert list(neighbors[neighbors["symbol"] < "B"]["similarity"]) == pytest.approx(
        [1.0] * 200
    )


def test_symbols_are_assigned_to_nearest_centroid(spark, folder):
    matrix = load_normalized_returns(folder)
    actual = (
        queries.symbol_return_clusters(spark, folder)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert list(actual.index) == list(matrix.index)
    assert list(actual["cluster_no"].unique()) == list(range(8))
    centroids = matrix.groupby(actual["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(matrix.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual["distance"],
        distances[np.arange(len(actual)), actual["cluster_no"]],
        atol=1e-6,
    )
    assert np.mean(distances.argmin(axis=1) == actual["cluster_no"]) >= 0.98


def test_clusters_do_not_depend_on_partitioning(spark, medium_data):
    vectors = ReturnVectors.of(stored_bars(spark, medium_data))
    repartitioned = ReturnVectors(
        vectors.rows.repartition(5), vectors.days, vectors.count
    )
    first, second = (
        cluster_symbols(input_vectors) for input_vectors in (vectors, repartitioned)
    )
    assert values(first, "symbol", "cluster_no") == values(
        second, "symbol", "cluster_no"
    )


def test_cluster_and_factor_counts_do_not_exceed_distinct_vector_count(twins):
    assert values(cluster_symbols(twins).groupBy("cluster_no").count()) == [
        (0, 40),
        (1, 2),
    ]
    assert set(values(common_factors(twins), "factor_no")) == {1, 2}


def assert_singular_vectors(result, matrix):
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)
    by_factor = result.toPandas().sort_values("trade_date").groupby("factor_no")
    assert list(by_factor.groups) == [1, 2, 3]
    for (_, factor), singular_value, singular_vector in zip(
        by_factor, singular_values, singular_vectors
    ):
        weights = factor["weight"].to_numpy()
        np.testing.assert_allclose(
            weights * np.sign(weights @ singular_vector), singular_vector, atol=1e-4
        )
        np.testing.assert_allclose(
            factor["explained_share"], singular_value**2 / len(matrix)
        )


def test_factors_match_leading_singular_vectors(spark, folder):
    assert_singular_vectors(
        queries.return_factor_model(spark, folder), load_normalized_returns(folder)
    )


def simulate_one_factor_market(spark, symbols, days):
    """Simulate returns as a common market factor plus noise, and return the matrix and its ReturnVectors."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(symbols, days)) + rng.normal(size=days)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = ((f"S{i}", np.arange(days), returns, i) for i, returns in enumerate(matrix))
    vectors = create_local_dataframe(
        spark,
        rows,
        "symbol string, days array<int>, returns array<double>, shape bigint",
    )
    return matrix, ReturnVectors(
        materialize(vectors.coalesce(2)), np.arange(days), symbols
    )


def test_factors_are_exact_for_long_date_range_with_one_dominant_factor(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "_BLOCK_CELLS", 400 * 1025)
    matrix, vectors = simulate_one_factor_market(spark, symbols=300, days=1025)
    assert_singular_vectors(common_factors(vectors), matrix)


def test_cell_centroids_do_not_collapse_for_long_date_range(spark):
    _, vectors = simulate_one_factor_market(spark, symbols=480, days=5000)
    assert len(fit_cell_centroids(vectors, vectors.sample(10), min_members=6)) >= 8


def test_volume_forecast_matches_least_squares_baseline_on_held_out_bars(
    spark, medium_data, tmp_path
):
    def build_lag_features(ref):
        query = f"""
            WITH RECURSIVE {versioning_sql.history}
            SELECT symbol, trade_date, ln(1 + volume) AS y FROM current_bars
            WHERE ref_name = '{ref}' AND volume >= 0 ORDER BY symbol, trade_date"""
        y = (
            run_sql(medium_data, query)
            .to_pandas()
            .set_index(["symbol", "trade_date"])["y"]
        )
        return pd.DataFrame(
            {lag: y.groupby("symbol").shift(lag) for lag in range(6)}
        ).assign(one=1.0)

    train = build_lag_features("train_v1")
    test = build_lag_features("main").dropna()
    test = test[
        test.index.get_level_values("trade_date")
        > train.index.get_level_values("trade_date").max()
    ]
    weights = np.linalg.lstsq(train.dropna().drop(columns=0), train.dropna()[0])[0]

    scored = queries.volume_forecast_model(
        spark, medium_data, model_folder=str(tmp_path / "model")
    )
    scored = scored.toPandas().set_index(["symbol", "trade_date"]).sort_index()
    assert list(scored.index) == list(test.index)
    np.testing.assert_allclose(scored[["actual", "previous"]], test[[0, 1]])
    errors = (
        scored["predicted"] - scored["actual"],
        test.drop(columns=0) @ weights - test[0],
    )
    assert np.linalg.norm(errors[0]) <= 1.001 * np.linalg.norm(errors[1])
    saved_model = VolumeModel.load(spark, str(tmp_path / "model"))
    assert saved_model == VolumeModel.train(
        History.read(spark, medium_data), "train_v1"
    )


@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_revision_model_beats_market_and_hour_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    query = f"""
        WITH {sql.feed}
        SELECT symbol, trade_date, coalesce(market, '') AS market, hour(min(received_at)) AS hour,
               first(({sql.measure_columns}) ORDER BY received_at, bar_id)
               IS DISTINCT FROM last(({sql.measure_columns}) ORDER BY received_at, bar_id) AS revised
        FROM usable LEFT JOIN listings USING (symbol) GROUP BY ALL"""
    examples = run_sql(data_dir, query).to_pandas()
    is_train = examples["trade_date"] < date(2025, 9, 15)
    rates = (
        examples[is_train]
        .groupby(["market", "hour"])["revised"]
        .agg(lambda y: (y.sum() + 1) / (len(y) + 2))
    )
    held_out = (
        examples[~is_train]
        .join(rates.rename("baseline"), ["market", "hour"])
        .fillna({"baseline": 0.5})
    )
    scored = queries.bar_revision_model(spark, data_dir).toPandas()
    joined = held_out.merge(scored, on=["symbol", "trade_date", "revised"])

    def log_loss(column):
        return -np.log(
            joined[column].where(joined["revised"], 1 - joined[column])
        ).mean()

    assert len(joined) == len(scored) == len(held_out)
    assert joined["probability"].between(0, 1, inclusive="neither").all()
    assert log_loss("probability") <= log_loss("baseline")


def test_feature_table_records_source_tag_and_commit(spark, small_data, table_name):
    history = History.read(spark, small_data)
    properties = write_feature_table(history, "train_v1", table_name).properties()
    assert properties[TAG_PROPERTY] == "train_v1"
    assert properties[COMMIT_PROPERTY] == str(history.catalog.head("train_v1"))


@pytest.mark.parametrize("model", [nearest_symbols, cluster_symbols, common_factors])
def test_model_returns_no_rows_without_eligible_symbols(spark, model):
    assert model(ReturnVectors.of(quotes(spark, bar("ONCE", adj_close=1.0)))).isEmpty()
