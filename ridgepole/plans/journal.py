"""Checkpoint state that lets a job resume after a restart."""

from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from ridgepole.sources import files
from ridgepole.sources.warehouse import Warehouse


class Journal:
    """JSON checkpoint store for one job execution, such as the retraining for one anchor day."""

    def __init__(self, warehouse: Warehouse, execution_id: str):
        self._spark = warehouse.spark
        self._folder = warehouse.path(f"journal/{execution_id}")

    def read(self, name: str) -> Any:
        """Return the named entry, or None if it does not exist."""
        return files.read_json(self._spark, f"{self._folder}/{name}.json")

    def write(self, name: str, entry: Any) -> None:
        """Create or overwrite the named entry."""
        files.write_json(self._spark, f"{self._folder}/{name}.json", entry)

    def once(self, name: str, step: Callable[[], Any]) -> dict[str, Any]:
        """Run a step unless it has already completed, and return its checkpointed report."""
        if self.read(name) is None:
            self.write(name, asdict(step()))
        return self.read(name)
