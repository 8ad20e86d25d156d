"""Generate a small dataset of edge-case rows.

All data is synthetic, including the malformed JSON and CSV. Values are drawn from short lists so
that ties, duplicates and conflicts are common.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
SYMBOLS = [
    "^ZQX",
    "QZAV",
    "qzav",
    "0041937",
    "K'XWZB",
    "LHLPB/W",
    "A B",
    "ÄÖ.B",
    "GJ=F",
]
PROVIDER_NAMES = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
PRICE_NAMES = ["open", "high", "low", "close", "adj_close"]
DAYS = [date(2025, 8, 25) + timedelta(days) for days in range(75)]
BUSY_DAYS = DAYS[55:64]


def write_dataset(folder: Path, reference_dir: Path, seed: int | None) -> str:
    """Write the tables using the schemas in `reference_dir`. If `seed` is None, the tables are empty."""
    generator = _TableRowGenerator(seed)
    for name in [name for name in vars(_TableRowGenerator) if not name.startswith("_")]:
        rows = [] if seed is None else getattr(generator, name)()
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class _TableRowGenerator:
    """Each public method generates the rows for the table of the same name."""

    def __init__(self, seed: int | None):
        self._random = random.Random(seed)

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *edge_cases, rate=0.12):
        return self._pick(*edge_cases) if self._random.random() < rate else default

    def _with_repeats(self, rows):
        rows = rows + self._random.choices(rows, k=len(rows) // 4)
        self._random.shuffle(rows)
        return rows

    def _moment(self, day):
        return datetime.combine(
            day, self._pick(time(0), time(2, 30), time(15, 59, 59), time(23, 55))
        )

    def _measures(self):
        if self._random.random() < 0.05:
            return dict.fromkeys(PRICE_NAMES, self._pick(None, NAN)) | {"volume": None}
        base_price = self._pick(8.0, 10.0, 10.0, 12.5)
        prices = {
            name: self._mostly(base_price, None, NAN, INF, 0.0, -1.0, 99.0)
            for name in PRICE_NAMES
        }
        return prices | {"volume": self._mostly(100, None, 0, -7, 2**53 + 1)}

    def _json_bar(self, rate):
        non_numeric = ["1.5", "NaN", True, [1]]
        bar = {
            name: self._mostly(self._pick(1.5, 2, None), *non_numeric, rate=rate)
            for name in PROVIDER_NAMES
        }
        bar["Volume"] = self._mostly(
            self._pick(7, 1200.0, None, 2**63 - 1), 1.5, 2**63, 1e30, "7", rate=rate
        )
        bar = {
            name: value for name, value in bar.items() if self._random.random() < 0.9
        }
        return self._mostly(bar, {}, {"Close": None}, {"close": 3.0, "Extra": "x"})

    def _written_day(self, rate):
        date_str = f"{self._pick(*BUSY_DAYS)}{self._pick('', '', ' 23:00:00-04:00', 'T00:00:00+09:00')}"
        return self._mostly(
            date_str, "2025-02-30", "2025-1-2", "", None, 20251020, rate=rate
        )

    def ingest_requests(self):
        rows = []
        for request_id in range(120):
            day = self._pick(*BUSY_DAYS)
            tickers = [
                self._mostly(
                    symbol, f"\t{symbol.lower()}　", f" {symbol}\n", "", "NOPE"
                )
                for symbol in self._random.choices(SYMBOLS, k=self._pick(1, 2, 4))
            ]
            edge_case_dates = [
                None,
                "",
                f" {day}",
                f"{day}\n",
                "2025-02-30",
                "0000-01-01",
                "0001-1-1",
                "2025-9-3",
            ]
            rows.append(
                {
                    "request_id": request_id,
                    "submitted_at": datetime(2025, 10, 26, 23, 55)
                    + timedelta(minutes=self._pick(0, 0, 4, 5, -2000)),
                    "run_kind": self._pick("scheduled", "manual"),
                    "trade_date": self._mostly(str(day), *edge_case_dates),
                    "tickers": self._mostly(
                        ",".join(tickers), None, "", " , ", rate=0.05
                    ),
                }
            )
        return rows

    def feed_responses(self):
        def make_record():
            bars_by_symbol = {
                symbol: self._json_bar(0.001)
                for symbol in self._random.sample(SYMBOLS, 6)
            }
            return {"Date": self._written_day(0.01)} | self._pick(
                bars_by_symbol, bars_by_symbol, self._json_bar(0.01)
            )

        rows = []
        for response_id in range(220):
            body = json.dumps(
                [make_record() for _ in range(self._pick(1, 6, 12))],
                indent=self._pick(None, 1),
            )
            edge_case_bodies = [
                None,
                "",
                "[]",
                "{}",
                "[1]",
                "[null]",
                "null",
                body[:-2],
                body + "x",
            ]
            latency = timedelta(
                seconds=self._pick(-1, 0, 30.7, 301, 600, 600.000001, 900)
            )
            rows.append(
                {
                    "response_id": response_id,
                    "request_id": self._random.randrange(125),
                    "attempt": self._pick(1, 2),
                    "received_at": datetime(2025, 10, 26, 23, 55) + latency,
                    "body": self._mostly(body, *edge_case_bodies, rate=0.2),
                }
            )
        return rows

    def feed_bars(self):
        rows = []
        for bar_id in range(900):
            day = self._pick(*DAYS[::3], *BUSY_DAYS * 3)
            rows.append(
                {
                    "bar_id": bar_id,
                    "received_at": self._moment(
                        day + timedelta(self._pick(-1, 0, 0, 0, 1, 2, 30))
                    ),
                    "channel": self._mostly("direct", None, "bulk", "(none)"),
                    "symbol": self._mostly(self._pick(*SYMBOLS), None, "", rate=0.05),
                    "bar_ts": self._mostly(self._moment(day), None, rate=0.03),
                    **self._measures(),
                }
            )
        return self._with_repeats(rows)

    def feed_wide(self):
        def make_bar():
            return self._mostly(
                self._measures()
                | {"volume": self._mostly(3.0, 0.5, NAN, None, INF, 1e19)},
                None,
            )

        def make_row(download_id):
            timestamp = self._moment(self._pick(*DAYS))
            metadata = {
                "download_id": download_id,
                "fetched_at": timestamp,
                "bar_ts": self._mostly(timestamp, None),
            }
            return metadata | {
                "qzav": make_bar(),
                "qzbu": make_bar(),
                "qzen": make_bar(),
            }

        return self._with_repeats([make_row(download_id) for download_id in range(60)])

    def feed_files(self):
        def make_record():
            symbol = self._mostly(self._pick(*SYMBOLS), "", None, 7)
            return {"Symbol": symbol, "Date": self._written_day(0.1)} | self._json_bar(
                0.04
            )

        def make_csv_line(columns):
            record = make_record()
            cells = [
                "" if record.get(name) is None else str(record[name])
                for name in columns
            ]
            return ",".join(
                self._mostly(cell, " 1", "+1e2", "5.", "1d", "inf", "1,2", rate=0.03)
                for cell in cells
            )

        rows = []
        for file_id in range(40):
            columns = self._random.sample(
                ["Symbol", "Date", "Date", "Remark", "close", *PROVIDER_NAMES], 8
            )
            file_format = self._pick("csv", "jsonl")
            lines = [
                (
                    make_csv_line(columns)
                    if file_format == "csv"
                    else json.dumps(make_record())
                )
                for _ in range(12)
            ]
            lines = [
                self._mostly(line, "", " ", line[:9], line * 2, "[]") for line in lines
            ]
            body = self._pick("\n", "\r\n").join(
                [",".join(columns), *lines, *self._pick([], [""])]
            )
            rows.append(
                {
                    "file_id": file_id,
                    "landed_at": self._moment(DAYS[0]),
                    "file_format": file_format,
                    "ticker": self._pick(None, "", "0041937", "qzav"),
                    "body": self._mostly(body, None, "", "\n" + body),
                }
            )
        return rows

    def listings(self):
        return [
            {
                "symbol": symbol,
                "market": self._pick("EAST", "WEST", "west"),
                "time_zone": self._pick(
                    "Australia/Sydney",
                    "America/New_York",
                    "Asia/Kolkata",
                    "EST",
                    "+09:00",
                    None,
                ),
                "sector": self._pick("health", "(all)", None),
                "listed_on": self._pick(None, None, DAYS[10], DAYS[60]),
                "delisted_on": self._pick(None, None, DAYS[57]),
            }
            for symbol in [*SYMBOLS[:-1], "NEVER"]
        ]

    def stock_prices(self):
        rows = [
            {
                "symbol": symbol,
                "trade_date": day,
                "loaded_at": self._moment(day + timedelta(delay)),
                **self._measures(),
            }
            for symbol in SYMBOLS
            for day in DAYS[:59]
            for delay in self._mostly([0], [], [0, 1, 40], rate=0.15)
            if day not in BUSY_DAYS or self._random.random() < 0.2
        ]
        return self._with_repeats([*rows, rows[0] | {"symbol": "ONCE"}])

    def legacy_prices(self):
        def make_record():
            symbol = self._mostly(self._pick(*SYMBOLS), None)
            fields = {
                "trade_date": self._pick(*DAYS, None),
                "symbol": symbol,
                "ticker": symbol,
                "origin": "desk",
            }
            return self._pick(
                None, self._measures() | fields | {"vol": 2**31 - 1, "open": 0.1}
            )

        versions = ["schema_v1", "schema_v2", "schema_v3"]
        return self._with_repeats(
            [
                {"batch_id": batch_id} | {name: make_record() for name in versions}
                for batch_id in range(30)
            ]
        )

    def versioned_prices(self):
        keys = {
            (
                commit_id,
                self._pick(*SYMBOLS[:4]),
                self._mostly(DAYS[commit_id * 2], DAYS[1], DAYS[71]),
            )
            for commit_id in range(34)
            for _ in range(self._pick(0, 3, 8))
        }
        rows = [
            {"commit_id": commit_id, "symbol": symbol, "trade_date": day}
            | self._measures()
            | self._mostly({"low": self._pick(-5.0, NAN, None)}, {}, rate=0.25)
            for commit_id, symbol, day in sorted(keys)
        ]
        return self._with_repeats(rows)

    def catalog_commits(self):
        def pick_parent_id(commit_id):
            return self._mostly(
                commit_id - self._pick(1, 1, 2, 3),
                None,
                commit_id,
                commit_id + 2,
                777,
                rate=0.08,
            )

        return [
            {
                "commit_id": commit_id,
                "parent_id": pick_parent_id(commit_id),
                "merge_parent_id": self._mostly(
                    None, pick_parent_id(commit_id), rate=0.35
                ),
                "committed_at": self._moment(self._pick(*DAYS)),
                "author": self._pick(None, "loader"),
                "message": self._pick(None, "größer"),
            }
            for commit_id in range(32)
            if commit_id != 5
        ]

    def catalog_refs(self):
        branches = ["main", "dev", "Dev", "staging", "prod", "sandbox"]
        tags = ["train_v1", "eom_2025_07", "eom_2025_08", "eom_2025_09"]
        timestamps = [
            datetime(2025, 7, 1),
            datetime(2025, 8, 1, 9),
            datetime(2025, 10, 1),
            datetime(2025, 10, 2),
        ]
        return [
            {
                "seq": seq * 3,
                "ref_name": name,
                "kind": "branch" if name in branches else self._mostly("tag", "branch"),
                "commit_id": self._mostly(
                    min(31, seq // 2 - self._pick(0, 0, 1, 4)), None, 777, 2
                ),
                "moved_at": self._mostly(timestamps[min(3, seq // 18)], *timestamps),
            }
            for seq, name in enumerate(
                [
                    *self._random.choices(["main"] * 6 + branches + tags, k=54),
                    *tags,
                    *branches,
                ]
            )
        ]

    def metadata_files(self):
        def fuzz(value):
            return self._mostly(value, None, "7", 7.5, [], {}, True, rate=0.06)

        def make_field():
            return {
                "id": fuzz(self._random.randrange(6)),
                "name": fuzz(
                    self._pick("close", "CLOSE", "Prev_Close", "open", "종가")
                ),
                "required": fuzz(self._pick(True, False)),
                "type": fuzz(self._pick("int", "long", {"type": "list"})),
                "doc": self._pick(None, 'at the "Close"', "größter\nWert"),
            }

        def make_snapshot_id():
            return fuzz(2**63 - 1 - self._random.randrange(7))

        def make_snapshot():
            metrics = [
                "added-records",
                "deleted-records",
                "added-data-files",
                "added-files-size",
            ]
            summary = {
                name: self._mostly(self._pick("0", "12"), 12, "-1", "", "1" * 19, "3\n")
                for name in metrics
            }
            return {
                "snapshot-id": make_snapshot_id(),
                "parent-snapshot-id": make_snapshot_id(),
                "timestamp-ms": fuzz(self._pick(1751327999999, 1751328000000, -1)),
                "summary": fuzz(
                    summary | {"operation": fuzz(self._pick("append", "delete"))}
                ),
            }

        def make_log_entry():
            return {
                "snapshot-id": make_snapshot_id(),
                "timestamp-ms": fuzz(self._pick(1759276800000, 1759276800001, -1)),
            }

        def make_list(factory):
            return fuzz([fuzz(factory()) for _ in range(self._pick(0, 3, 6))])

        def make_metadata():
            return {
                "format-version": fuzz(2),
                "last-updated-ms": fuzz(1751327999999),
                "current-schema-id": fuzz(self._random.randrange(4)),
                "default-spec-id": fuzz(0),
                "current-snapshot-id": self._mostly(make_snapshot_id(), -1),
                "properties": fuzz({"write.format.default": fuzz("orc")}),
                "schemas": make_list(
                    lambda: {
                        "schema-id": fuzz(self._random.randrange(4)),
                        "fields": make_list(make_field),
                    }
                ),
                "partition-specs": make_list(
                    lambda: {
                        "spec-id": fuzz(self._pick(0, 1)),
                        "fields": make_list(make_field),
                    }
                ),
                "snapshots": make_list(make_snapshot),
                "snapshot-log": make_list(make_log_entry),
                'a "b".c': self._pick(2**63, -5, 1.0, "", None),
            }

        rows = []
        for file_index in range(70):
            body = json.dumps(
                make_metadata(),
                indent=self._pick(None, 2),
                ensure_ascii=self._pick(True, False),
            )
            table = self._random.randrange(25)
            version = self._random.randrange(6)
            path = f"db/table_{table}/metadata/{version:05}-{file_index}.metadata.json"
            rows.append(
                {
                    "file_path": self._mostly(
                        path, f"loose_{file_index}.json", f"{path}/metadata/x"
                    ),
                    "written_at": self._moment(DAYS[0]),
                    "body": self._mostly(
                        body,
                        None,
                        "",
                        "{}",
                        "[]",
                        "7",
                        body[:-1],
                        body + body,
                        rate=0.25,
                    ),
                }
            )
        return rows
