"""Date and time expressions. Timestamps are timezone-naive, and the session time zone is never used."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_REQUEST_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def parse_request_date(text: Column) -> Column:
    """Parse a year-month-day string, with optional zero padding. Return null unless the whole string matches."""
    return F.when(text.rlike(_REQUEST_DATE_PATTERN), text.try_cast("date"))


def day_as_written(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of `text`, ignoring any time or offset. Return null if it is invalid."""
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), text.substr(1, 10).try_cast("date"))


def format_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def to_local_time(utc_timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to `time_zone`, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_timestamp)


def to_trade_date(moment: Column, time_zone: Column | None = None) -> Column:
    """Return the market-local date of `moment`, which is read as UTC if `time_zone` is given and as local otherwise."""
    return (moment if time_zone is None else to_local_time(moment, time_zone)).cast(
        "date"
    )


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of the weekdays in the inclusive range, or null if `end_date` is before `start_date`."""
    return F.when(
        start_date <= end_date, F.filter(F.sequence(start_date, end_date), is_weekday)
    )


def explode_weekdays(start_date: Column, end_date: Column) -> Column:
    """Generate one `trade_date` row per weekday in the range. Holidays are not excluded."""
    return F.explode(weekdays_between(start_date, end_date)).alias("trade_date")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def hour_start(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def to_minute_timestamp(utc_ts: Column) -> Column:
    """Truncate a UTC timestamp to the minute and return it as TIMESTAMP_LTZ, which watermarks require."""
    epoch_minutes = (
        F.unix_date(utc_ts.cast("date")).cast("bigint") * 24 * 60
        + F.hour(utc_ts) * 60
        + F.minute(utc_ts)
    )
    return F.timestamp_seconds(epoch_minutes * 60)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` alone would shift the value by the system time zone.

    Timezone-aware datetimes are converted to UTC.
    """
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if out of range."""
    timestamp = F.timestamp_add(
        "MILLISECOND", millis, timestamp_literal(date(1970, 1, 1))
    )
    return F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp)
