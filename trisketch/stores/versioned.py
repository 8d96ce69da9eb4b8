"""Idempotent upserts on plain Parquet.

Parquet has no ``MERGE``, and overwriting a directory loses data if the job fails midway. Instead,
each commit writes a new data directory, then a small manifest listing that version's directories.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trisketch.sources.paths import OwnPath, SharedPath
from trisketch.sources.scratch import write_table
from trisketch.sources.tables import create_summary_table

MergeFn = Callable[[DataFrame], DataFrame]

# Once a version has this many data directories, the next commit compacts the newest into its own.
_MAX_DATA_DIRS = 16


def merge_by(*keys: str, using: Callable[[str], Column] = F.sum) -> MergeFn:
    """Return a merge function that aggregates all non-key columns by key (default: sum)."""

    def merge(df: DataFrame) -> DataFrame:
        aggregates = [
            using(name).alias(name) for name in df.columns if name not in keys
        ]
        return df.groupBy(*keys).agg(*aggregates).select(*df.columns)

    return merge


def latest_by(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``version`` for each key."""
    return merge_by(*keys, using=lambda name: F.max_by(name, "version"))


class VersionedTable:
    """A single-writer, merge-on-read table whose versioned commits each apply at most once.

    A commit writes only its own rows. ``merge_fn``, which must be associative, combines them with
    earlier rows at read time. If the schema has a ``version`` column, each commit populates it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFn | None = None,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._manifests = self._folder / "_versions"
        self._schema = schema
        self._merge = merge_fn or (lambda df: df)
        self._written: dict[str, OwnPath] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return self._manifest()["version"]

    @property
    def facts(self) -> dict:
        """The metadata recorded with the latest commit."""
        return self._manifest()["facts"]

    @property
    def n_rows(self) -> int:
        """The number of stored rows before merging."""
        return sum(self._manifest()["folders"].values())

    def read(self) -> DataFrame:
        """Return the current merged snapshot. It stays readable until the second commit from now."""
        return self._merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Return the committed rows unmerged, so callers can filter before aggregating."""
        return self._read(self._manifest()["folders"])

    def commit(
        self,
        rows: DataFrame,
        version: int | None = None,
        *,
        replace: bool = False,
        facts: dict | None = None,
    ) -> bool:
        """Append ``rows`` as ``version`` (default: the next), or overwrite the table if ``replace``
        is true. Return ``False`` without writing if the table has already reached that version.
        """
        base_manifest = self._manifest()
        version = base_manifest["version"] + 1 if version is None else version
        if version <= base_manifest["version"]:
            return False
        rows = self._conform(rows, version)
        data_dirs = {} if replace else dict(base_manifest["folders"])
        if len(data_dirs) >= _MAX_DATA_DIRS:
            rows = self._merge(
                self._read(_pop_dirs_to_compact(data_dirs)).unionByName(rows)
            )
        output = write_table(rows, self._folder.new_child(f"v{version}"))
        self._written[output.path.name] = output.path
        data_dirs[output.path.name] = output.count

        manifest_path = self._manifests.new_child(f"{version:019d}")
        manifest_path.create_json(
            {"version": version, "folders": data_dirs, "facts": facts or {}}
        )
        self._written[manifest_path.name] = manifest_path
        retained_names = {
            *data_dirs,
            manifest_path.name,
            *base_manifest["folders"],
            base_manifest.get("name"),
        }
        for name in self._written.keys() - retained_names:
            self._written.pop(name).remove()
        return True

    def _conform(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.selectExpr(
            *(
                f"cast({version if field.name == 'version' else field.name} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
                for field in StructType.fromDDL(self._schema)
            )
        )

    def _manifest(self) -> dict:
        names = self._manifests.names("[0-9]*")
        if not names:
            return {"version": -1, "folders": {}, "facts": {}}
        return {**(self._manifests / names[-1]).read_json(), "name": names[-1]}

    def _read(self, data_dirs: dict[str, int]) -> DataFrame:
        paths = [
            f"{self._folder}/{name}"
            for name, row_count in data_dirs.items()
            if row_count
        ]
        if not paths:
            return create_summary_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _pop_dirs_to_compact(data_dirs: dict[str, int]) -> dict[str, int]:
    """Pop the newest half of ``data_dirs``, then older ones while each has no more rows than the
    total popped so far. This way, large old directories are rewritten progressively less often.
    """
    to_compact = dict(data_dirs.popitem() for _ in range(len(data_dirs) // 2))
    while data_dirs and next(reversed(data_dirs.values())) <= sum(to_compact.values()):
        to_compact.update([data_dirs.popitem()])
    return to_compact
