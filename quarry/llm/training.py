"""Fitting small models in one task of the cluster, on samples of a stated size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.textual import give_back_memory, make_room

_STEPS = 1 << 30


def sample_of_each(documents: DataFrame, kind: str, size: int) -> DataFrame:
    """At most ``size`` rows of ``documents(doc_id, kind)`` for each value of ``kind``, picked
    by a hash of their ids. Repeated rows count once, and can make the sample smaller.

    A first cut by hash, at twice the share needed, keeps the last one from seeing more rows
    as the table grows."""
    counts = documents.groupBy(kind).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS))
    near = documents.join(counts, kind).where(place * F.col("_rows") <= F.lit(float(_STEPS)) * (2 * size + 100))
    order = Window.partitionBy(kind).orderBy(F.xxhash64("doc_id"), "doc_id")
    return near.select("doc_id", kind).distinct().withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= size).drop("_nth")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[tuple]], Any]) -> Any:
    """What ``fit`` returns for the rows of ``sample``, which must be few enough for one task.
    Spark's driver only gets the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        model = pickle.dumps(fit(rows))
        del rows
        give_back_memory()
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit([])
