"""List an output table's loads and resolve which partition folders are current."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from tripline.functions.times import DAY, EPOCH, to_micros
from tripline.operators.joins import TimeRange
from tripline.sources.files import SharedPath

# Compacted loads are stored separately so that streams do not read them as new data.
COMPACTED_FOLDER = "merged"
# Empty marker folders. A load marked REPLACES supersedes earlier loads of its partitions;
# one marked MERGES supersedes all earlier loads from the number in the marker's suffix onward.
REPLACES, MERGES = "_REPLACES", "_MERGES-"


@dataclass(frozen=True)
class PartitionFolder:
    """The folder for one partition of a load, or for one day of it in a compacted load."""

    path: str
    load: int
    partition: str = ""
    day: str | None = None

    @property
    def is_merged(self) -> bool:
        return self.path.startswith(COMPACTED_FOLDER)

    @property
    def values(self) -> dict[str, str]:
        """The partition values, keyed by column name."""
        pairs = (
            segment.split("=", 1) for segment in self.partition.split("/") if segment
        )
        return {column: unquote(value) for column, value in pairs}

    def may_hold(self, ranges: Sequence[TimeRange]) -> bool:
        """Return True if the folder's day overlaps any time range, or is missing or unparseable."""
        try:
            day_start = to_micros(date.fromisoformat(self.day or "") - EPOCH.date())
        except ValueError:
            return True
        day_end = day_start + to_micros(DAY)
        return any(
            low < day_end and (high is None or day_start <= high)
            for low, high in ranges
        )


@dataclass(frozen=True)
class Load:
    """One committed write: the folders it added and which earlier data it supersedes."""

    path: str
    number: int
    folders: tuple[PartitionFolder, ...]
    replaces: bool
    merges_from: int | None


def list_loads(
    table_path: SharedPath, pattern: str, partition_by: Sequence[str], by_day: bool
) -> list[Load]:
    """List the table's loads whose paths match a glob pattern such as ``load=*``."""
    depth = pattern.count("/") + 1
    load_paths = table_path.find(pattern)
    if not load_paths:
        return []
    load_numbers = {path: int(path.rpartition("=")[2]) for path in load_paths}
    folders: dict[str, list[PartitionFolder]] = {path: [] for path in load_paths}
    dir_globs = [f"{column}=*" for column in (*partition_by, *["day"] * by_day)]
    for folder_path in (
        table_path.find("/".join([pattern, *dir_globs])) if dir_globs else load_paths
    ):
        parts = folder_path.split("/")
        path, partition = "/".join(parts[:depth]), "/".join(
            parts[depth:][: len(partition_by)]
        )
        day = parts[-1].removeprefix("day=") if by_day else None
        if path in folders:
            folders[path].append(
                PartitionFolder(folder_path, load_numbers[path], partition, day)
            )
    markers = dict(
        p.rsplit("/", 1) for p in table_path.find(f"{pattern}/{{{REPLACES},{MERGES}*}}")
    )

    def build_load(path: str) -> Load:
        marker = markers.get(path, "")
        merges_from = (
            int(marker.removeprefix(MERGES)) if marker.startswith(MERGES) else None
        )
        return Load(
            path,
            load_numbers[path],
            tuple(folders[path]),
            marker == REPLACES,
            merges_from,
        )

    return list(map(build_load, load_paths))


def get_active_loads(loads: Sequence[Load]) -> list[Load]:
    """Return the loads not superseded by a compacted load. ``loads`` must be in ascending order."""
    active: list[Load] = []
    for load in loads:
        while (
            active
            and load.merges_from is not None
            and active[-1].number >= load.merges_from
        ):
            active.pop()
        active.append(load)
    return active


def get_current_folders(loads: Sequence[Load]) -> list[PartitionFolder]:
    """Return each partition's active folders from its latest replacement onward.

    ``loads`` must be in ascending order.
    """
    active = get_active_loads(loads)
    last_replaced = {
        f.partition: f.load for load in active if load.replaces for f in load.folders
    }
    folders = (f for load in active for f in load.folders)
    return [f for f in folders if f.load >= last_replaced.get(f.partition, 0)]
