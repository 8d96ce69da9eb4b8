"""Persistent storage for count sketches, including their dimensions and hash functions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators.sketch import CountSketch
from trisketch.sources.paths import SharedPath
from trisketch.stores.pinned import save_or_validate_settings, load_settings
from trisketch.stores.versioned import VersionedTable


class SketchStore:
    """A store for a single sketch, or one per key (e.g. per day), all with the same parameters."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)

    def save(self, sketch: CountSketch) -> None:
        """Upsert the sketch, replacing matching keys and leaving other keys unchanged.

        Raises ``SettingsMismatch`` if the stored sketches have different parameters.
        """
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in sketch.cells.dtypes
        )
        metadata = {
            "spec": sketch.spec.to_dict(),
            "by": sketch.by,
            "columns": columns_ddl,
        }
        save_or_validate_settings(self._folder, metadata)
        self._table(metadata).commit(sketch.cells, replace=not sketch.by)

    def load(self) -> CountSketch:
        """Load the sketch, restoring its parameters from the stored metadata."""
        metadata = load_settings(self._folder)
        cells = self._table(metadata).read().drop("version")
        return CountSketch(
            cells, SketchSpec.from_dict(metadata["spec"]), tuple(metadata["by"])
        )

    def _table(self, metadata: dict) -> VersionedTable:
        def get_latest_sketch_per_key(cells: DataFrame) -> DataFrame:
            latest_version = F.max("version").over(Window.partitionBy(*metadata["by"]))
            return (
                cells.withColumn("newest", latest_version)
                .filter("version = newest")
                .drop("newest")
            )

        merge_fn = get_latest_sketch_per_key if metadata["by"] else None
        schema = f"{metadata['columns']}, version bigint"
        return VersionedTable(self._spark, str(self._folder), schema, merge_fn)
