"""Versioned Parquet tables with atomic partition overwrites.

Overwriting Parquet in place loses rows if the job fails midway, and a job cannot read the data it
is overwriting. Each write therefore goes to a new directory and then commits a small manifest that
maps every partition to its current directory. Until the manifest exists, readers see the previous
snapshot. Concurrent writers are not supported.
"""

import json
import posixpath
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, zeroifnull
from pyspark.sql.types import StructType

from skygauge.sources.files import OwnPath, SharedPath
from skygauge.sources.tables import Partitioning, read_folders

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
ResolveFn = Callable[[DataFrame], DataFrame]

_VERSIONS = "_versions"
_VERSION_PREFIX = "version-"
_DATA_PREFIX = "data-"
_ADDED_IN_COLUMN = "_added_in"


@dataclass(frozen=True)
class _Version:
    """A table version's manifest. ``folders`` maps partitions to base paths relative to the root.

    ``additions`` lists each partition's later delta paths, and ``keys`` holds the upsert keys.
    """

    number: int = 0
    last_batch_id: int | None = None
    folders: dict[str, str] = field(default_factory=dict)
    schema: str = ""
    additions: dict[str, list[str]] = field(default_factory=dict)
    keys: Sequence[str] = ()

    @classmethod
    def current(cls, root: SharedPath) -> "_Version":
        version_numbers = (root / _VERSIONS).suffixes(_VERSION_PREFIX)
        if not version_numbers:
            return cls()
        return cls(
            **json.loads((root / cls(int(version_numbers[-1])).file).read_text())
        )

    @property
    def file(self) -> str:
        return f"{_VERSIONS}/{_VERSION_PREFIX}{self.number:012d}"

    @property
    def paths(self) -> set[str]:
        """All files and directories needed to read this version."""
        folders = self.folders_of(self.folders)
        return {self.file, *folders, *map(posixpath.dirname, folders)}

    def folders_of(self, partitions: Iterable[str]) -> list[str]:
        folder_lists = (
            [self.folders[name], *self.additions.get(name, ())]
            for name in sorted(partitions)
        )
        return [folder for folders in folder_lists for folder in folders]

    def newest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            raise ValueError(
                "only the view that keeps this table knows how its rows add up"
            )
        row_version = zeroifnull(_ADDED_IN_COLUMN)
        value_cols = df.drop(*self.keys).columns
        return df.groupBy(*self.keys).agg(
            *[max_by(c, row_version).alias(c) for c in value_cols]
        )


def _get_committed_version(root: SharedPath) -> _Version:
    version = _Version.current(root)
    if not version.number:
        raise FileNotFoundError(f"no table has been completed at {root}")
    return version


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``, using the schema in its manifest."""
    schema = _get_committed_version(SharedPath(spark, path)).schema
    return SnapshotTable(spark, path, schema, Partitioning.undivided()).read()


def list_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data directories at ``path`` that hold only superseded rows or failed writes.

    An in-progress write is also unreferenced, so call this only when no writer is active.
    """
    root = SharedPath(spark, path)
    referenced_paths = _get_committed_version(root).paths
    names = [f"{_DATA_PREFIX}{suffix}" for suffix in root.suffixes(_DATA_PREFIX)]
    return [f"{root}/{name}" for name in names if name not in referenced_paths]


class SnapshotTable:
    """A partitioned table with atomic commits.

    ``replace`` and ``merge`` rewrite the affected partitions (copy-on-write). ``add`` and
    ``upsert`` write only deltas, which are merged on read using ``resolve_fn`` or by keeping the
    latest row per key. A partition is compacted once it has more than ``max_additions`` deltas.

    Files written by this instance are deleted ``keep_versions`` commits after being superseded,
    which gives readers time to finish and keeps a long-running stream from filling the disk.
    Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        resolve_fn: ResolveFn | None = None,
        max_additions: int = 32,
        keep_versions: int = 20,
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self._settle = resolve_fn
        self._max_additions = max_additions
        self._keep_versions = keep_versions
        self._own: dict[str, OwnPath] = {}
        self._replaced: deque[list[OwnPath]] = deque()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def partitions(self) -> list[str]:
        return sorted(self._current().folders)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        version = self._current()
        selected = version.folders.keys() & set(
            version.folders if partitions is None else partitions
        )

        def read_partitions(names: set[str], schema: StructType) -> DataFrame:
            paths = [f"{self._root}/{folder}" for folder in version.folders_of(names)]
            return read_folders(self._spark, schema, paths)

        df = read_partitions(selected - version.additions.keys(), self._schema)
        if uncompacted := selected & version.additions.keys():
            unmerged_df = read_partitions(
                uncompacted, StructType([*self._schema]).add(_ADDED_IN_COLUMN, "long")
            )
            df = df.union(
                (self._settle or version.newest)(unmerged_df).select(*df.columns)
            )
        return df

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed micro-batch. Raise if it is older."""
        last_batch_id = self._current().last_batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._root} holds batch {last_batch_id} but was sent batch {batch_id}: "
                "the table belongs to another checkpoint"
            )
        return batch_id == last_batch_id

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        base_version = self._current()
        new_folders = self._write(rows.to(self._schema))
        unchanged = base_version.folders.keys() - {*partitions, *new_folders}
        folders = {name: base_version.folders[name] for name in unchanged} | new_folders
        additions = {
            name: base_version.additions[name]
            for name in unchanged & base_version.additions.keys()
        }
        self._commit(base_version, batch_id, folders=folders, additions=additions)

    def merge(self, updates_df: DataFrame, merge_fn: MergeFn) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Finding those partitions takes an extra pass, so cache ``updates_df`` if it is expensive.
        """
        if affected_partitions := self.partitioning.touched_by(updates_df):
            self.replace(
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
            )

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as a delta for ``resolve_fn`` to merge. Replaying it is a no-op."""
        if not self.holds_batch(batch_id) and not updates_df.isEmpty():
            self._add(self._settle(updates_df), batch_id)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``. The keys must determine the partition."""
        if not rows.isEmpty():
            self._add(rows, batch_id=None, keys=keys)

    def _add(
        self, rows: DataFrame, batch_id: int | None, keys: Sequence[str] = ()
    ) -> None:
        base_version = self._current()
        row_version = lit(base_version.number + 1).cast("bigint")
        new_folders = self._write(
            rows.to(self._schema).withColumn(_ADDED_IN_COLUMN, row_version)
        )
        delta_paths = {
            name: [*base_version.additions.get(name, ()), new_folders[name]]
            for name in new_folders.keys() & base_version.folders.keys()
        }
        folders = new_folders | base_version.folders
        additions = base_version.additions | delta_paths
        self._commit(
            base_version, batch_id, folders=folders, additions=additions, keys=keys
        )
        if to_compact := [
            name for name in delta_paths if len(delta_paths[name]) > self._max_additions
        ]:
            self.replace(self.read(to_compact), to_compact)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new, uncommitted directory and return each partition's relative path."""
        folder = self._root.fresh(_DATA_PREFIX)
        prefix = f"{self.partitioning.name}="
        self.partitioning.writer(rows).parquet(str(folder))
        name = folder.name
        new_folders = {
            value: f"{name}/{prefix}{value}" for value in folder.suffixes(prefix)
        }
        for path in new_folders.values():
            self._own |= {name: folder, path: folder / posixpath.basename(path)}
        if not new_folders:
            folder.remove()
        return new_folders

    def _commit(self, base_version: _Version, batch_id: int | None, **updates) -> None:
        updates["last_batch_id"] = (
            base_version.last_batch_id if batch_id is None else batch_id
        )
        new_version = replace(
            base_version,
            number=base_version.number + 1,
            schema=self._schema.toDDL(),
            **updates,
        )
        manifest = json.dumps(asdict(new_version), sort_keys=True)
        self._own[new_version.file] = (self._root / new_version.file).write_text(
            manifest
        )
        self._retire(base_version.paths - new_version.paths)

    def _current(self) -> _Version:
        return _Version.current(self._root)

    def _retire(self, stale_paths: set[str]) -> None:
        """Queue the stale paths this instance wrote for deletion, and delete any past retention."""
        self._replaced.append(
            [self._own.pop(name) for name in stale_paths if name in self._own]
        )
        if len(self._replaced) > self._keep_versions:
            for path in self._replaced.popleft():
                path.remove()
