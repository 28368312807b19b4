"""Replay a stream one load at a time so that tests control the contents of each micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import SharedPath
from riskloom.sources.loads import stage_in_order
from riskloom.workspace import scratch_folder


class Replay:
    """Replays ``rows`` as a file stream, with micro-batches in ascending ``order_by`` order."""

    def __init__(
        self, rows: DataFrame, order_by: str | Column = "seq", min_loads: int = 2
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = stage_in_order(rows, order_by, min_loads)
        self._watched = SharedPath(self._spark, scratch_folder(self._spark, "replay"))

    @property
    def loads_left(self) -> int:
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released loads, including any released later."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(str(self._watched), recursiveFileLookup=True)

    def release(self) -> None:
        """Atomically move the next load into the source directory; do nothing if none remain."""
        if self._waiting:
            load_path = SharedPath(self._spark, self._waiting.pop(0))
            load_path.move_to(self._watched / f"{len(self._waiting):06d}-to-go")


def run_replays(
    query: StreamingQuery, *replays: Replay, loads: int | None = None
) -> None:
    """Process the next ``loads`` loads of each replay (default: all remaining), then stop the query."""
    try:
        for _ in range(
            max(replay.loads_left for replay in replays) if loads is None else loads
        ):
            for replay in replays:
                replay.release()
            query.processAllAvailable()
    finally:
        query.stop()
