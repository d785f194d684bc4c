"""Versioned model registry with a promotion log that tracks the current champion."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from wardlake.ml.model import AcuityModel
from wardlake.sources.files import Location

RegistryEntry = dict[str, Any]


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of saved models with an append-only log of release decisions.

    The champion is the most recently promoted version. A model is saved before its log entry is
    written, so the champion can always be loaded. The log never contains patient data.
    """

    root: Location

    def entries(self) -> list[RegistryEntry]:
        """Return all log entries, oldest first."""
        log_dir = self.root / "log"
        return [(log_dir / name).read_json() for name in log_dir.children()]

    def record(self, **entry: Any) -> None:
        """Append one entry to the log."""
        staging_path = self.root.unique_child("_entry")
        staging_path.write_json(entry)
        log_dir = self.root / "log"
        staging_path.move_to(log_dir / f"{len(log_dir.children()) + 1:08d}.json")

    def register(self, model: AcuityModel, promoted: bool, **details: Any) -> int:
        """Save and log the model as the next version, making it the champion if ``promoted``."""
        version = max(map(int, self.root.partition_values("version")), default=0) + 1
        staging_path = self.root.unique_child("_model")
        model.save(staging_path)
        staging_path.move_to(self.root / f"version={version}")
        metadata = {"algorithm": model.algorithm, "settings": model.settings}
        self.record(version=version, promoted=promoted, **metadata, **details)
        return version

    def champion_version(self) -> int | None:
        """Return the latest promoted version, or None if no model has been promoted.

        Raises if the log is unreadable: treating a failed lookup as "no champion" would let any
        candidate replace a better model.
        """
        promoted_versions = [
            entry["version"] for entry in self.entries() if entry["promoted"]
        ]
        return promoted_versions[-1] if promoted_versions else None

    def load(self, version: int) -> AcuityModel:
        return AcuityModel.load(self.root / f"version={version}")
