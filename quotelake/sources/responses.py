"""Parse provider responses, which are JSON arrays with one element per day.

An element is wide if any of its fields is an object; each such field is a bar keyed by ticker.
Otherwise the element is flat and represents a single bar with no symbol. A response is accepted
or rejected as a whole, so validation runs within each row and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.binding import let, with_columns_computed_once
from quotelake.functions.dates import day_as_written
from quotelake.functions.measures import has_measure
from quotelake.functions.variants import is_object, member, parse_json_strict
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.latest import first_per_key
from quotelake.schema import MEASURES, PROVIDER_MEASURES
from quotelake.sources.measure_cells import (
    MEASURE_VARIANT_SCHEMA,
    parse_error_reason,
    json_cells,
    parse_measure_cells,
    with_exact_volumes,
)

# `verdict` values for responses that contain bars.
SHAPES = ["wide", "flat"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `bars` and a `verdict` giving the response shape or parse failure reason."""
    elements, bars = F.col("_elements"), F.col("bars")
    verdict = (
        F.when(F.col("body").isNull(), "no_body")
        .when(elements.isNull() | ~F.forall(elements, is_object), "malformed")
        .when(F.size(elements) == 0, "empty")
        .when(F.exists(bars, lambda bar: bar["trade_date"].isNull()), "no_date")
        .when(
            F.exists(bars, lambda bar: parse_error_reason(bar["measures"]).isNotNull()),
            "bad_measure",
        )
        .when(F.exists(bars, lambda bar: bar["symbol"].isNotNull()), "wide")
        .otherwise("flat")
    )
    body = with_exact_volumes(F.col("body"))
    responses = with_columns_computed_once(
        responses, _elements=parse_json_strict(body, "array<variant>")
    )
    responses = with_columns_computed_once(
        responses, bars=F.flatten(F.transform(elements, _element_bars))
    )
    return with_columns_computed_once(responses, verdict=verdict).drop(
        "_elements", "body"
    )


def is_readable() -> Column:
    """Check whether a parsed response can be loaded. An empty array is a valid response."""
    return F.col("verdict").isin("empty", *SHAPES)


def readable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that can be loaded, with their parsed `bars`.

    If a `parts` column is present, each row covers one of `parts` request chunks, starting at its
    `first_ticker`. The chunks are merged into one response, which is kept only if all are readable.
    """
    parsed = parse_responses(responses).filter(is_readable())
    if "parts" in responses.columns:
        bars = F.transform(
            "bars",
            lambda bar: bar.withField(
                "symbol", F.coalesce(bar["symbol"], "first_ticker")
            ),
        )
        max_exprs = (
            F.max(name).alias(name)
            for name in ("response_id", "attempt", "received_at")
        )
        merged = parsed.groupBy("request_id", "parts").agg(
            *max_exprs,
            F.flatten(F.collect_list(bars)).alias("bars"),
            F.count("*").alias("readable_parts"),
        )
        parsed = merged.filter("readable_parts = parts")
    return parsed.select("request_id", "response_id", "attempt", "received_at", "bars")


def first_response_per_request(responses: DataFrame) -> DataFrame:
    """Deduplicate readable responses, keeping the lowest `response_id` for each request."""
    return first_per_key(responses, ["request_id"], "response_id")


def bars_in_window(days: int, first_ticker: Column) -> Column:
    """Filter `bars` to those with at least one measure in the `days`-day window from the request's `trade_date`.

    Flat bars use `first_ticker` as their symbol. `element` is the index of the bar's element in the response.
    """

    def is_usable_in_window(bar: Column) -> Column:
        day_offset = F.datediff(bar["trade_date"], "trade_date")
        return day_offset.between(0, days - 1) & has_measure(bar["measures"])

    def to_quote(bar: Column) -> Column:
        measures = bar["measures"]
        return F.struct(
            *(bar[name].alias(name) for name in ["element", "trade_date"]),
            *(measures[name].alias(name) for name in MEASURES),
            F.coalesce(bar["symbol"], first_ticker).alias("symbol"),
        )

    return F.transform(F.filter("bars", is_usable_in_window), to_quote)


def requested_bars(responses: DataFrame, requests: DataFrame, days: int) -> DataFrame:
    """Explode `responses` into one row per bar matching the request's tickers and `days`-day window.

    Tickers are matched with a semi join to avoid copying a long ticker list to every response and
    scanning it for every bar.
    """
    first_ticker = F.get("tickers", 0).alias("first_ticker")
    bars = responses.join(
        requests.select("request_id", "trade_date", first_ticker), "request_id"
    ).select(
        "request_id",
        "response_id",
        "received_at",
        F.inline(bars_in_window(days, F.col("first_ticker"))),
    )
    requested_symbols = requests.select(
        "request_id", F.explode("tickers").alias("symbol")
    )
    return bars.join(
        broadcast_if_small(requested_symbols), requested_symbols.columns, "left_semi"
    )


def audit_shapes(responses: DataFrame) -> DataFrame:
    """Report each response's `verdict` and, if it has bars, its date count, bar count and missing fields."""
    bars = F.col("bars")
    has_bars = F.col("verdict").isin(SHAPES)
    missing_fields = F.filter(
        F.lit(list(PROVIDER_MEASURES)),
        lambda _, place: F.exists(bars, lambda bar: bar["absent"][place]),
    )
    parsed = parse_responses(responses).withColumn("absent", missing_fields)
    return parsed.select(
        "response_id",
        "verdict",
        F.when(has_bars, F.size(F.array_distinct(bars["trade_date"]))).alias("days"),
        F.when(has_bars, F.size(bars)).alias("bars"),
        F.when(has_bars, F.array_join("absent", ",")).alias("missing_fields"),
    )


def _element_bars(element: Column, place: Column) -> Column:
    """Parse the response element at index `place` into bars. Only JSON strings are parsed as dates."""
    entries = F.map_entries(element.try_cast(f"map<string, {MEASURE_VARIANT_SCHEMA}>"))
    null_symbol = F.lit(None).cast("string")
    flat_entries = F.array(
        F.struct(
            null_symbol.alias("key"),
            element.try_cast(MEASURE_VARIANT_SCHEMA).alias("value"),
        )
    )
    parsed = F.struct(
        day_as_written(member(element, "Date", as_type="string")).alias("day"),
        F.filter(entries, lambda entry: entry["value"].isNotNull()).alias("wide"),
    )

    def build_bar(trade_date: Column, symbol: Column, cells: Column) -> Column:
        return F.struct(
            place.alias("element"),
            trade_date.alias("trade_date"),
            symbol.alias("symbol"),
            parse_measure_cells(cells, blanks=["null"]).alias("measures"),
            F.transform(cells, lambda cell: cell.isNull()).alias("absent"),
        )

    def extract_bars(parsed: Column) -> Column:
        return F.transform(
            F.when(F.size(parsed["wide"]) > 0, parsed["wide"]).otherwise(flat_entries),
            lambda entry: let(
                json_cells(entry["value"]),
                lambda cells: build_bar(parsed["day"], entry["key"], cells),
            ),
        )

    return let(parsed, extract_bars)
