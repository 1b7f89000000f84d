"""The warehouse's durable commit log, which records committed and rolled-back loads.

Data is only ever written to new directories. Creating one small file here commits it and creating
another rolls it back, so both loads and rollbacks are atomic.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field, replace

from starmart.storage import SharedPath

# Journal table name for whole deliveries. A delivery is committed once all its tables are loaded.
DELIVERIES = "deliveries"


@dataclass(frozen=True)
class LoadRecord:
    """Commit metadata for one load.

    Attributes:
        run_no: The run of a restartable build that committed the load.
        mode: The write mode: ``append``, ``replace`` (overwrite all earlier rows) or ``correct``
            (overwrite earlier rows with the same keys).
        place: The load's 1-based sequence number within its table.
    """

    table_name: str
    load_id: str
    run_no: int
    row_count: int = 0
    null_counts: dict[str, int] = field(default_factory=dict)
    mode: str = "append"
    place: int = 0

    @property
    def columns_with_nulls(self) -> list[str]:
        return [name for name, count in self.null_counts.items() if count]


class Journal:
    """Commit log stored under ``<warehouse>/journal``. Supports one writer per table at a time."""

    def __init__(self, warehouse: SharedPath):
        self._warehouse = warehouse
        self.folder = warehouse / "journal"

    def enter(self, record: LoadRecord) -> None:
        entry = replace(
            record, place=len((self.folder / record.table_name).names()) + 1
        )
        self._entry(record.table_name, record.load_id).create_text(
            json.dumps(asdict(entry))
        )

    def has_entry(self, table_name: str, load_id: str) -> bool:
        return self._entry(table_name, load_id).exists()

    def take_back(self, load_id: str) -> None:
        """Roll back a load atomically across all tables."""
        if not self.is_taken_back(load_id):
            self._entry("rollbacks", load_id).create_text(
                json.dumps({"load_id": load_id})
            )

    def is_taken_back(self, load_id: str) -> bool:
        return self.has_entry("rollbacks", load_id)

    def finished(self, table_name: str) -> list[LoadRecord]:
        """Return a table's committed loads, oldest first, excluding any that were rolled back."""
        table_dir = self.folder / table_name
        file_names = table_dir.names()
        rolled_back = (self.folder / "rollbacks").names() if file_names else []
        entries = (
            (table_dir / name).read_text()
            for name in file_names
            if name not in rolled_back
        )
        return sorted(
            (LoadRecord(**json.loads(entry)) for entry in entries),
            key=lambda r: r.place,
        )

    def current(self, table_name: str) -> list[LoadRecord]:
        """Return the `finished` loads not superseded by a later ``replace`` load."""
        loads = self.finished(table_name)
        replace_indices = [i for i, load in enumerate(loads) if load.mode == "replace"]
        return loads[max(replace_indices, default=0) :]

    def delivery_folder(self, load_id: str) -> str:
        """Return the path to a delivery's clean layer."""
        return f"{self._warehouse.uri}/{DELIVERIES}/{validate_name(load_id)}"

    def delivery_folders(self) -> list[str]:
        """Return the clean layer paths of all committed deliveries, oldest first."""
        return [
            self.delivery_folder(load.load_id) for load in self.finished(DELIVERIES)
        ]

    def _entry(self, table_name: str, load_id: str) -> SharedPath:
        return self.folder / f"{table_name}/{validate_name(load_id)}.json"


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use in paths and SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"use only letters, digits, hyphens and underscores: {name!r}")
    return name
