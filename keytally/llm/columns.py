"""Compute columns from a text column in Arrow batches."""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_SENT: set[str] = set()
#: What this Python worker keeps between tasks, and the stage they belong to.
_KEPT: dict = {"stage": None, "objects": {}}


def enter_stage() -> None:
    """Give back what tasks of another stage have left in this Python worker."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if stage != _KEPT["stage"]:
        held = bool(_KEPT["objects"])
        _KEPT.update(stage=stage, objects={})
        if held:
            gc.collect()  # they may refer to themselves, and tasks on arrays hardly ever collect


def kept_in_stage(make: Callable, *args):
    """``make(*args)``, made once per Python worker and stage."""
    enter_stage()
    key = make, *args
    if key not in _KEPT["objects"]:
        _KEPT["objects"][key] = make(*args)
    return _KEPT["objects"][key]


def send_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application.

    Functions that run in Python on the executors import it there, whether or
    not it is installed on them.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    root = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SENT.add(context.applicationId)


def with_text_columns(docs: DataFrame, text_col: str, schema: str,
                      start: Callable[[], Callable[[pa.Array], dict]]) -> DataFrame:
    """``docs`` with the columns of ``schema`` computed from ``text_col``.

    ``start`` is called once per task and returns the function that maps a
    batch's text (as UTF-8 bytes, null as empty) to ``{column: values}``.
    Input columns named like a new one, in any case, are replaced.
    """
    send_package(docs.sparkSession)
    new = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    out = T.StructType([*kept, *new])
    source = docs.select(*[docs[f.name] for f in kept], docs[text_col].cast("binary").alias("__text"))
    fields = list(to_arrow_schema(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enter_stage()
        compute = start()
        for batch in batches:
            values = compute(batch.column(batch.num_columns - 1).fill_null(b""))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(values[f.name], f.type) for f in fields]],
                names=out.names)

    return source.mapInArrow(run, out)
