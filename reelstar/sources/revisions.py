"""Replace a dataset by writing a new revision instead of overwriting its files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from reelstar.folders import StoragePath

COMPLETE_MARKER = "_COMPLETE"


def list_partition_folders(dataset_path: StoragePath) -> list[str]:
    """List a dataset's ``column=value`` partition directories, ignoring temporary output from incomplete writes."""
    return [name for name in dataset_path.folder_names() if "=" in name]


def parse_partition_value(folder_name: str) -> str:
    return folder_name.partition("=")[2]


def resolve_latest_partitions(layers: Sequence[StoragePath]) -> dict[str, StoragePath]:
    """Map each partition directory name to the last of ``layers`` that contains it."""
    return {name: layer for layer in layers for name in list_partition_folders(layer)}


class Revisions:
    """Numbered revision directories under ``root``. A revision is visible only once it is marked complete."""

    def __init__(self, root: StoragePath):
        self.root = root

    def complete(self) -> list[StoragePath]:
        """Return the completed revisions, oldest first."""
        paths = (self.root / name for name in self._names())
        return [path for path in paths if (path / COMPLETE_MARKER).exists()]

    def add(self, write_fn: Callable[[str], None]) -> StoragePath:
        """Write the next revision with ``write_fn`` and mark it complete on success."""
        next_version = max(map(int, self._names()), default=0) + 1
        revision = self.root / f"{next_version:08d}"
        write_fn(str(revision))
        (revision / COMPLETE_MARKER).make_marker()
        return revision

    def _names(self) -> list[str]:
        return [name for name in self.root.folder_names() if name.isdigit()]
