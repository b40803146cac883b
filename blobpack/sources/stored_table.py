"""Parquet tables that support overwrites and appends with concurrent readers."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from blobpack import storage
from blobpack.session import qualify_path
from blobpack.sources.tables import empty_dataframe


class StoredTable:
    """A directory of Parquet parts with a ``_current`` file listing the active ones, newest first.

    Each write creates a new part and commits by replacing ``_current``. Readers never see a partial
    write, a failed write has no effect, and no data is ever deleted. Streaming writers pass
    ``batch_id`` to make replayed micro-batches idempotent. Assumes a single writer at a time.

    Rows are conformed to ``schema`` by column name on write; missing columns are filled with null.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, table_dir)
        self._schema = DataType.fromDDL(schema)
        self._current = storage.join(self._folder, "_current")

    def exists(self) -> bool:
        return storage.exists(self._current)

    def n_writes(self) -> int:
        return self._state()["n_writes"]

    def fit(self, df: DataFrame) -> DataFrame:
        return df.to(self._schema)

    def read(self, newest_parts: int | None = None) -> DataFrame:
        """Read the current snapshot, or only its newest parts. Empty before the first write."""
        paths = [self._locate(part) for part in self._state()["parts"][:newest_parts]]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        newest_parts: int | None = None,
    ) -> None:
        """Commit a new part that replaces all active parts, or only the latest ``newest_parts``."""
        state = self._state()
        if batch_id is not None and batch_id <= state["batch_id"]:
            return
        part = f"part-{uuid.uuid4().hex}"
        self.fit(df).write.parquet(self._locate(part))
        new_state = {
            "parts": (
                [part]
                if newest_parts is None
                else [part, *state["parts"][newest_parts:]]
            ),
            "batch_id": state["batch_id"] if batch_id is None else batch_id,
            "n_writes": state["n_writes"] + 1,
        }
        storage.write_bytes(self._current, json.dumps(new_state).encode())

    def _locate(self, part: str) -> str:
        return storage.to_spark_path(storage.join(self._folder, part))

    def _state(self) -> dict:
        text = storage.read_text(self._current)
        return (
            json.loads(text) if text else {"parts": [], "batch_id": -1, "n_writes": 0}
        )
