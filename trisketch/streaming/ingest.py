"""Ingestion of a text stream into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from trisketch.sources.line_streams import parse_items
from trisketch.sources.paths import SharedPath
from trisketch.stores.pinned import save_or_validate_settings, load_settings
from trisketch.streaming.job import StreamJob


class ItemIngest(StreamJob):
    """Parses each ``line`` as an integer and appends it to a table, quarantining malformed lines.

    Valid and malformed rows go to two partitions of one Parquet sink, so they commit atomically.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_items(stream_df).withColumns(
            {
                "readable": F.expr("item IS NOT NULL"),
                "line": F.expr("if(item IS NULL, line, NULL)"),
            }
        )
        save_or_validate_settings(self._schema_folder(), parsed_df.schema.jsonValue())
        return parsed_df

    def items(self) -> DataFrame:
        """Return the valid rows, with the stream's other columns and the parsed ``item``."""
        return self._stored().filter("readable").drop("line", "readable")

    def unreadable(self) -> DataFrame:
        """Return the malformed rows, whose line is not a single 64-bit integer."""
        return self._stored().filter("NOT readable").drop("item", "readable")

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").partitionBy("readable")
        return parquet_writer.option("path", f"{self.state_dir}/lines")

    def _stored(self) -> DataFrame:
        schema = StructType.fromJson(load_settings(self._schema_folder()))
        return self.spark.read.schema(schema).parquet(f"{self.state_dir}/lines")

    def _schema_folder(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.state_dir}/schema")
