"""Run user-defined SQL continuously on the scored stream.

The scoring job writes each scored batch to a staging directory exactly once. That directory is read
as a stream and registered as a view, and each statement runs as a streaming query on the view with
its own checkpoint. All statements therefore share a single scoring pass, and a statement added
later backfills from the first row.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.records import conform_to_schema
from riskloom.operators.reports import register_scores
from riskloom.schemas import SCORE_TABLE
from riskloom.sources.catalog import LOAD_ID, CatalogTable
from riskloom.sources.files import SharedPath
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loads import Batch
from riskloom.sources.tables import get_batch_bytes, create_empty_df, stream_files
from riskloom.streaming.batches import StreamRun, Streams

log = logging.getLogger(__name__)

LIVE_VIEW, RESULT_VIEW = "live_scores", "result"

_WHOLE_RESULT = "result"
_COLUMNS = "_columns"
_COLUMNS_FILE = "schema.json"

# View names are session-scoped, so each job must resolve its statements before another replaces the view.
_VIEW_BINDING_LOCK = threading.Lock()


class Statement(NamedTuple):
    """A SQL query on the view and the output directory for its result.

    Non-aggregate results are appended, and aggregates are rewritten in full after each batch. For a
    large aggregate, set ``key`` to its grouping columns to upsert only the changed groups. An upsert
    cannot retract a group, so a query that filters groups, e.g. with ``HAVING``, is still rewritten
    in full.

    ``then`` is a post-query that runs at read time on the stored output, exposed as ``result``. It can
    use operations that streaming does not support: ranking, selecting the latest rows, counting
    distinct values, or dropping groups.
    """

    sql: str
    output: str
    key: Sequence[str] = ()
    then: str | None = None


class LiveSql:
    """Incrementally maintains the result of each named statement over all rows scored so far.

    The view exposes ``seq`` and the 24 scored fields. Operations that Spark does not support on streams,
    such as window functions, are rejected at startup unless they are in a statement's ``then``.
    """

    def __init__(
        self,
        spark: SparkSession,
        statements: Mapping[str, Statement],
        run: StreamRun,
        view_name: str = LIVE_VIEW,
    ):
        self._spark = spark
        self._run = run
        self._statements = statements
        self._scored = SharedPath(spark, f"{run.checkpoint}/scored")
        self._scored.make_folder()
        scored = stream_files(
            spark,
            [str(self._scored)],
            SCORE_TABLE,
            maxBytesPerTrigger=get_batch_bytes(spark),
        )
        with _VIEW_BINDING_LOCK:
            register_scores(scored, view_name)
            self._results = {
                name: spark.sql(statement.sql) for name, statement in statements.items()
            }
        for name, statement in statements.items():
            _apply_post_query(
                create_empty_df(spark, self._results[name].schema), statement
            )
        self._tables = {
            name: self._open_output(name, statement)
            for name, statement in statements.items()
        }

    def append(self, scored: DataFrame, batch: Batch) -> None:
        """Write a scored batch to the staging directory. The write is atomic and idempotent."""
        if not (self._scored / batch.load_id).exists():
            with self._scored.appearing(batch.load_id) as temp_path:
                conform_to_schema(scored, SCORE_TABLE).write.parquet(temp_path)

    def follow(self, start: Callable[[], Streams]) -> Streams:
        """Start the statement queries, then the job that calls :meth:`append`. They stop with the job."""
        queries = []
        try:
            for name in self._results:
                queries.append(self._start(name))
            job = start()
        except BaseException:
            for query in queries:
                query.stop()
            raise
        job.followers += queries
        return job

    def read(self, name: str) -> DataFrame:
        """Return the current result of a statement. Its output table is empty until the first batch."""
        return _apply_post_query(self._tables[name].read(), self._statements[name])

    def _open_output(
        self, name: str, statement: Statement
    ) -> KeyedTable | CatalogTable:
        """Open the output table. Checkpoints and outputs are statement-specific, so reuse by another fails."""
        output = SharedPath(self._spark, statement.output)
        schema = self._results[name].schema
        checkpoint = SharedPath(self._spark, self._own_run(name).checkpoint)
        key = statement.key
        if key and _has_post_aggregate_operators(self._results[name]):
            log.warning(
                "%s is written whole; choose among its groups in `then` to write only changes",
                name,
            )
            key = ()
        owner_json = json.dumps(
            [statement.sql.split(), key, output.uri(), checkpoint.uri()]
        )
        for folder in (checkpoint, output):
            if not folder.claim("_statement", "owner.json", owner_json):
                if (folder / "_statement/owner.json").read_text() != owner_json:
                    raise ValueError(
                        f"{folder} belongs to another statement; use a new name and output"
                    )
        output.claim(_COLUMNS, _COLUMNS_FILE, schema.json())
        if key:
            return KeyedTable.create_if_missing(
                self._spark, statement.output, schema, key
            )
        return CatalogTable.in_folder(self._spark, statement.output, schema)

    def _own_run(self, name: str) -> StreamRun:
        return StreamRun(
            f"{self._run.checkpoint}/statements/{name}", self._run.follow_interval
        )

    def _start(self, name: str) -> StreamingQuery:
        result_df = self._results[name]
        table = self._tables[name]
        run = self._own_run(name)
        if isinstance(table, KeyedTable):
            return run.start_stateful(result_df, table.upsert, "update")

        def overwrite_result(batch_df: DataFrame, _: Batch) -> None:
            if batch_df.isEmpty():
                table.clear_load(_WHOLE_RESULT)
            else:
                table.write_load(batch_df, _WHOLE_RESULT)

        try:
            return run.start_stateful(result_df, overwrite_result, "complete")
        except AnalysisException:
            # Spark supports complete output mode only for aggregations.
            return run.start_stateful(result_df, table.append, "append")


def read_result(spark: SparkSession, statement: Statement) -> DataFrame:
    """Read a statement's result as written by a running or finished job, even one in another application."""
    schema_path = SharedPath(spark, statement.output) / f"{_COLUMNS}/{_COLUMNS_FILE}"
    if not schema_path.exists():
        raise FileNotFoundError(f"no job has kept a result in {statement.output}")
    if KeyedTable.exists(spark, statement.output):
        return _apply_post_query(KeyedTable(spark, statement.output).read(), statement)
    schema = StructType.fromJson(json.loads(schema_path.read_text()))
    return _apply_post_query(
        CatalogTable.in_folder(spark, statement.output, schema).read(), statement
    )


def _apply_post_query(stored: DataFrame, statement: Statement) -> DataFrame:
    stored = stored.drop(LOAD_ID)
    if not statement.then:
        return stored
    escaped_sql = statement.then.replace("{", "{{").replace("}", "}}")
    return stored.sparkSession.sql(
        f"WITH {RESULT_VIEW} AS (TABLE {{stored}}) ({escaped_sql}\n)", stored=stored
    )


def _has_post_aggregate_operators(df: DataFrame) -> bool:
    """Return whether the analyzed plan has operators other than projections and aliases above an aggregate."""

    def get_children(node: object) -> list:
        return [node.children().apply(index) for index in range(node.children().size())]

    def is_above_aggregate(node: object) -> bool:
        return any(
            child.nodeName() == "Aggregate" or is_above_aggregate(child)
            for child in get_children(node)
        )

    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "SubqueryAlias"):
        node = node.child()
    return is_above_aggregate(node)
