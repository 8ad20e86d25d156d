"""Synthetic test datasets small enough to compute the expected results by hand."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.sources.dataset import table_schema
from tests.building import MONDAY, SATURDAY, TUESDAY, bar


def write_tables(dataset_dir: Path, **tables: list[dict]) -> str:
    """Write each table's row dicts to Parquet and return the dataset path. Omitted columns are null."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table_schema(name))),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def sound(symbol: str, day=MONDAY, price: float = 1.0, **more) -> dict:
    """Build a valid bar with all prices set to `price` and a volume of 10, then apply the overrides in `more`."""
    return (
        bar(
            symbol,
            day,
            price,
            open=price,
            high=price,
            low=price,
            adj_close=price,
            volume=10,
        )
        | more
    )


def write_history(dataset_dir: Path) -> str:
    """Write a versioned table with six commits, a feed with one new bar, and an unversioned table with two loads.

    1 writes A, B ── 2 writes A again, C ────── 5 merges 4 (main)
     ├─ 3 writes A again, C (dev)               │
     ├─ 4 writes D twice (staging) ─────────────┘
     └─ 6 writes an inverted Saturday bar E (faulty)

    F is an uncommitted write: its commit ID, 7, is not in the catalog.
    """
    parents_by_commit = {
        1: (None, None),
        2: (1, None),
        3: (1, None),
        4: (1, None),
        5: (2, 4),
        6: (1, None),
    }
    rows_by_commit = {
        1: [sound("A"), sound("B")],
        2: [sound("A", price=2.0), sound("C", TUESDAY)],
        3: [sound("A", price=3.0), sound("C", TUESDAY)],
        4: [sound("D"), sound("D")],
        6: [sound("E", SATURDAY, low=2.0)],
        7: [sound("F")],
    }
    branches = [
        ("main", 1),
        ("main", 2),
        ("main", 5),
        ("dev", 2),
        ("dev", 3),
        ("staging", 5),
        ("staging", 4),
    ]
    branches += [("faulty", 6), ("faulty", 6), ("gone", 1), ("gone", None)]
    tags = [("train_v1", 1), ("eom_2025_07", 3), ("eom_2025_08", 2), ("eom_2025_09", 5)]
    ref_updates = [(*update, "branch") for update in branches] + [
        (*update, "tag") for update in tags
    ]
    start = datetime(2025, 7, 1)
    return write_tables(
        dataset_dir,
        versioned_prices=[
            row | {"commit_id": commit_id}
            for commit_id, rows in rows_by_commit.items()
            for row in rows
        ],
        catalog_commits=[
            {
                "commit_id": commit_id,
                "parent_id": parent_id,
                "merge_parent_id": merge_parent_id,
            }
            | {"committed_at": start, "author": f"by {commit_id}"}
            for commit_id, (parent_id, merge_parent_id) in parents_by_commit.items()
        ],
        catalog_refs=[
            {
                "seq": seq,
                "ref_name": name,
                "kind": kind,
                "commit_id": commit_id,
                "moved_at": start + timedelta(seq),
            }
            for seq, (name, commit_id, kind) in enumerate(ref_updates, 1)
        ],
        feed_bars=[sound("G", bar_id=1, bar_ts=start, received_at=start)],
        stock_prices=[
            sound("A", loaded_at=start + timedelta(days)) for days in (0, 1, 1)
        ],
    )
