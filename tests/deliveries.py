"""Simulate a streaming file source by writing a table to a directory one file at a time."""

import os

import numpy as np
import pyarrow.parquet as pq

from trisketch.sources.tables import SCHEMAS, table_path


class StreamFileFeeder:
    """Split a table evenly into three files. Numbered batches stay ordered and may span two files."""

    def __init__(self, spark, data_dir, name, landing_dir):
        table = pq.read_table(table_path(data_dir, name))
        if "batch_no" in table.column_names:
            table = table.sort_by("line_id")
        self._waiting = [
            table.take(indices) for indices in np.array_split(np.arange(len(table)), 3)
        ]
        self._spark = spark
        self._name = name
        self._inbox = landing_dir
        self._sent = 0
        landing_dir.mkdir(parents=True)

    def deliver(self, n_files=3):
        """Write the next ``n_files`` files and return a stream reading one file per micro-batch."""
        for chunk in self._waiting[self._sent : self._sent + n_files]:
            self._sent += 1
            pq.write_table(chunk, file_path := self._inbox / f"{self._sent}.parquet")
            os.utime(file_path, (1_700_000_000 + self._sent,) * 2)
        reader = self._spark.readStream.schema(SCHEMAS[self._name])
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self._inbox))
