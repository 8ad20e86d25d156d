"""Common factors of symbol returns, computed as the leading right singular vectors of the return matrix."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from quotelake.models.vectors import ReturnVectors
from quotelake.operators.frames import create_local_dataframe

_SCHEMA = "factor_no int, trade_date date, weight double, explained_share double"
# Maximum number of elements of the day-by-day Gram matrix to aggregate in one pass.
_BLOCK_CELLS = 1 << 22
_NEGLIGIBLE = 1e-13


def common_factors(vectors: ReturnVectors, factors: int = 3) -> DataFrame:
    """Return each factor's daily weights and the share of total variation it explains.

    For the return matrix X, Spark aggregates the Gram matrix X'X, one block of rows per pass. It has one row
    and column per day regardless of the number of symbols, and its eigenvectors are the exact factors.
    """
    spark = vectors.rows.sparkSession
    num_days = len(vectors.days)
    if not vectors.count:
        return create_local_dataframe(spark, [], _SCHEMA)
    gram_matrix = np.zeros((num_days, num_days))
    rows_per_block = max(1, _BLOCK_CELLS // num_days)
    for start in range(0, num_days, rows_per_block):
        rows, columns = slice(start, start + rows_per_block), slice(start, None)
        gram_matrix[rows, columns] = vectors.total(
            lambda matrix, a=rows, b=columns: matrix[:, a].T @ matrix[:, b]
        )

    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="U")
    eigenvalues, eigenvectors = (
        eigenvalues[::-1][:factors],
        eigenvectors[:, ::-1][:, :factors],
    )
    eigenvectors *= np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
    trade_dates = [
        date(1970, 1, 1) + timedelta(int(epoch_day)) for epoch_day in vectors.days
    ]
    rows = (
        (factor_index + 1, trade_date, float(weight), float(eigenvalue / vectors.count))
        for factor_index, eigenvalue in enumerate(eigenvalues)
        if eigenvalue > _NEGLIGIBLE * eigenvalues[0]
        for trade_date, weight in zip(trade_dates, eigenvectors[:, factor_index])
    )
    return create_local_dataframe(spark, rows, _SCHEMA)
