"""Exponential moving averages (EMAs) as window functions, without truncated history or Python UDFs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Within a block, values are scaled up by at most this factor.
_MAX_SCALE = 1e30


def with_exponential_means(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    ema_specs: dict[str, tuple[Column, float]],
) -> DataFrame:
    """Add an EMA column for each `name: (value, alpha)`, with a smoothing factor `alpha` between 0 and 1.

    The EMA is seeded with the series' first value, and each new value is weighted by `alpha`.
    Only leading values may be null. Each series must fit in a single task, as daily series do.

    With decay d = 1 - alpha, the EMA at step t is d^t times the running sum of alpha * value / d^i.
    Since d^i would underflow in a long series, the sum restarts in each block, and the final values
    of the preceding blocks are accumulated into a carry term.
    """
    fastest_decay = 1 - max(alpha for _, alpha in ema_specs.values())
    block_size = max(1, int(math.log(_MAX_SCALE) / -math.log(fastest_decay)))
    series_window = Window.partitionBy(partition_col).orderBy(order_col)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(partition_col, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_index = F.row_number().over(series_window) - 1
    offset = F.col("_offset")

    def apply_weight(value: Column, alpha: float) -> Column:
        return value * F.when(F.lag(value).over(series_window).isNull(), 1.0).otherwise(
            alpha
        )

    def sum_within_block(name: str, decay: float) -> Column:
        scale = F.pow(F.lit(decay), offset)
        return F.sum(F.col(name) / scale).over(block_window) * scale

    def add_carry(name: str, decay: float) -> Column:
        block_ends = F.collect_list(F.when(offset == block_size - 1, F.col(name))).over(
            preceding_window
        )
        carry = F.aggregate(
            block_ends, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        return F.col(name) + carry * F.pow(F.lit(decay), offset + 1)

    decays = {name: 1 - alpha for name, (_, alpha) in ema_specs.items()}
    return (
        df.withColumns(
            {
                "_block": F.floor(row_index / block_size),
                "_offset": row_index % block_size,
            }
        )
        .withColumns({name: apply_weight(*spec) for name, spec in ema_specs.items()})
        .withColumns(
            {name: sum_within_block(name, decay) for name, decay in decays.items()}
        )
        .withColumns({name: add_carry(name, decay) for name, decay in decays.items()})
        .drop("_block", "_offset")
    )
