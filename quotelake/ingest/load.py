"""Load targets for quotes: a catalog table or a branch of a versioned table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import timestamp_literal, utc_now
from quotelake.operators.joins import anti_join_keys
from quotelake.operators.pruning import (
    DateFilter,
    materialize_with_days,
    prune_by_dates,
)
from quotelake.schema import KEY, QUOTE_COLUMNS
from quotelake.sources.conform import conform, require_keys
from quotelake.sources.dataset import read_table
from quotelake.storage import Folder, materialize, scratch_folder
from quotelake.tables.catalog import BY_MONTH, Table, file_names, write_scratch_table
from quotelake.versioning.table import CommitResult, VersionedTable


@dataclass(frozen=True)
class Branch:
    """A target branch and the author to record on its commits."""

    table: VersionedTable
    name: str = "main"
    author: str | None = None


# A catalog table name or a branch.
Target = str | Branch


class Load(ABC):
    """A single load run, with access to the target's existing rows and the rows the run has appended."""

    appended_rows = 0

    def append(self, bars: DataFrame) -> None:
        """Conform `bars` to the quote schema and append them. Existing rows are not modified."""
        self.appended_rows += self._write(
            require_keys(conform(bars, time_column="trade_date"))
        )

    def append_missing(self, bars: DataFrame) -> None:
        """Append only the `bars` whose symbol and date are not already in the target."""
        bars, dates = materialize_with_days(bars)
        self.append(anti_join_keys(bars, self.stored_on_days_of(dates), KEY))

    @abstractmethod
    def stored_on_days_of(self, dates: DataFrame) -> DataFrame:
        """Return the target's rows for the given `dates`. The result may include other dates too."""

    @abstractmethod
    def added_rows(self) -> DataFrame:
        """Read back the rows this load appended to the target."""

    @abstractmethod
    def _write(self, quotes: DataFrame) -> int:
        """Write the quotes and return the number of rows written."""


class TableLoad(Load):
    """Appends to a catalog table, tagging rows with a single `loaded_at` value to identify them later.

    If the table lacks that column, the appended keys are recorded instead; the existence check has
    confirmed they are new. Files seen before the first write cannot contain these rows and are not reread.
    """

    def __init__(self, table: Table):
        self.table = table
        self.loaded_at = utc_now()
        self._has_load_time = "loaded_at" in table.schema.names
        self._outer_days: list[int] = []
        self._earlier_files: set[str] = set()
        self._began_writing = False

    def stored_on_days_of(self, dates: DataFrame) -> DataFrame:
        existing = self.table.read_days_of(dates)
        if not self._began_writing:
            self._earlier_files |= file_names(existing)
        return existing

    def added_rows(self) -> DataFrame:
        if not self._outer_days:
            return self.table.read().select(QUOTE_COLUMNS).limit(0)
        candidates = self.table.read_days(
            DateFilter.between(min(self._outer_days), max(self._outer_days)),
            self._earlier_files,
        )
        if self._has_load_time:
            return candidates.filter(
                F.col("loaded_at") == timestamp_literal(self.loaded_at)
            ).select(QUOTE_COLUMNS)
        return candidates.join(
            self.table.spark.read.parquet(self._noted_keys.uri), KEY, "left_semi"
        ).select(QUOTE_COLUMNS)

    def _write(self, quotes: DataFrame) -> int:
        self._began_writing = True
        if not self._has_load_time:
            quotes = materialize(quotes)
            quotes.select(KEY).write.mode("append").parquet(self._noted_keys.uri)
        with_load_time = quotes.withColumn(
            "loaded_at", timestamp_literal(self.loaded_at)
        )
        epoch_day = F.unix_date("trade_date")
        metrics = self.table.append(
            with_load_time, first_day=F.min(epoch_day), last_day=F.max(epoch_day)
        )
        if metrics["rows"]:
            self._outer_days += [metrics["first_day"], metrics["last_day"]]
        return metrics["rows"]

    @cached_property
    def _noted_keys(self) -> Folder:
        return scratch_folder(self.table.spark, "added-keys")


class BranchLoad(Load):
    """Writes each append to a branch as a single atomic commit.

    Concurrent loads can share a branch: each commit excludes bars that another load has already added.
    """

    def __init__(self, branch: Branch):
        self.branch = branch
        self.commits: list[CommitResult] = []

    def append_missing(self, bars: DataFrame) -> None:
        self.append(bars)

    def stored_on_days_of(self, dates: DataFrame) -> DataFrame:
        return prune_by_dates(self.branch.table.read(self.branch.name), dates)

    def added_rows(self) -> DataFrame:
        is_from_this_load = F.col("commit_id").isin(
            [commit.commit_id for commit in self.commits]
        )
        return (
            self.branch.table.read(self.branch.name)
            .filter(is_from_this_load)
            .select(QUOTE_COLUMNS)
        )

    def _write(self, quotes: DataFrame) -> int:
        branch = self.branch
        commit = branch.table.append_missing(
            branch.name, materialize(quotes), "load quotes", branch.author
        )
        if commit is None:
            return 0
        self.commits.append(commit)
        return commit.rows


def start_load(spark: SparkSession, target: Target) -> Load:
    """Start a load, creating the partitioned table and its database if they do not exist."""
    return (
        BranchLoad(target)
        if isinstance(target, Branch)
        else TableLoad(Table.ensure(spark, target))
    )


def create_working_copy(spark: SparkSession, data_dir: str) -> str:
    """Copy the quotes stored in `data_dir` to a new scratch table and return its name."""
    return write_scratch_table(
        read_table(spark, data_dir, "stock_prices"), "stock_prices", BY_MONTH
    ).name
