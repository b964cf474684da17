"""Records of delimited files whose quoted values hold line breaks, with large files read in parts.

A line belongs to a quoted value if an odd number of quotes stands before it in its file. So
quotes are counted first, for each part of a file that a task reads. Then every task knows how
its part begins. A record that runs over the end of a part is put together from its pieces.
Quotes may stand in quoted values only, and lines end in ``\\n`` or ``\\r\\n``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _open_since(parts: list[tuple[int, int, int]]) -> dict[tuple[int, int], int | None]:
    """For each part, given as file, start and number of lines with an odd number of quotes:
    the start of the part where the record began that is open at its beginning, if one is."""
    since, last, began = {}, None, None
    for file, start, odd_lines in sorted(parts):
        began = began if file == last else None
        since[file, start], last = began, file
        if odd_lines:
            began = start if (odd_lines + (began is not None)) % 2 else None
    return since


def _assemble(since: dict[tuple[int, int], int | None], pieces: bool):
    """Function from lines to the records that lie in one part, without each file's header, or
    else to the ``pieces`` of the others."""
    cut = {(file, at) for (file, start), began in since.items() if began is not None for at in (start, began)}

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, began, header, held, inside = None, None, False, [], 0

        def piece(text: str) -> pa.RecordBatch:
            opened = place[1] if began is None else began
            return pa.record_batch([[text], *([pa.scalar(x, pa.int64())] for x in (place[0], opened, place[1]))], names=names)

        names = ["record", "file", "opened", "start"]
        for batch in batches:
            lines, files, starts = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            edges = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(lines)]):
                if a == b or pieces and (files[a], starts[a]) not in cut:
                    continue
                if place != (files[a], starts[a]):
                    if held and pieces and not header:
                        yield piece("\n".join(held))
                    place, held = (int(files[a]), int(starts[a])), []
                    began, header = since[place], place[1] == 0
                    inside = int(began is not None)
                part = lines.slice(a, b - a)
                after = (inside + np.cumsum(pc.count_substring(part, '"').to_numpy(zero_copy_only=False) & 1)) & 1
                before = np.concatenate([[inside], after[:-1]])
                inside, broken = int(after[-1]), (before | after) == 1
                whole = ~broken
                if header and whole[0] and not held:
                    whole[0] = header = False
                joined = []
                for text, is_open in zip(part.filter(pa.array(broken)).to_pylist(), after[broken]):
                    held.append(text)
                    if is_open:
                        continue
                    if began is not None:
                        if pieces:
                            yield piece("\n".join(held))
                        began = None
                    elif not header:
                        joined.append("\n".join(held))
                    header, held = False, []
                if not pieces:
                    found = pa.concat_arrays([part.filter(pa.array(whole)), pa.array(joined, part.type)])
                    nothing = pa.nulls(len(found), pa.int64())
                    yield pa.record_batch([found, nothing, nothing, nothing], names=names)
        if held and pieces and not header:
            yield piece("\n".join(held))

    return assemble


@contextmanager
def same_parts(spark: SparkSession) -> Iterator[None]:
    """Spark cuts files by the number of cores, which may change while a job runs. In here it
    cuts them as it does at the start."""
    key = "spark.sql.files.minPartitionNum"
    given = spark.conf.get(key, None)
    spark.conf.set(key, given or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, given) if given else spark.conf.unset(key)


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """``record``: each record of the delimited files at ``path`` as text, without their headers.
    None if every line is a record, so that Spark's own reader can split the files. Build and
    use it within ``same_parts``; a task that meets another part than expected fails."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    odd_lines, returns = F.count_if(quotes % 2 == 1), F.count_if(F.contains("value", F.lit("\r")))
    parts = lines.groupBy("file", "start").agg(odd_lines.alias("odd_lines"), returns.alias("returns")).collect()
    if not any(part.odd_lines or part.returns for part in parts):
        return None
    since = _open_since([(part.file, part.start, part.odd_lines) for part in parts])
    schema = "record string, file long, opened long, start long"
    records = lines.mapInArrow(_assemble(since, False), schema).select("record")
    if any(began is not None for began in since.values()):
        pieces = lines.mapInArrow(_assemble(since, True), schema)
        joined = pieces.groupBy("file", "opened").agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("pieces"))
        joined = joined.where("pieces[0].start = opened")  # else its beginning is a header
        records = records.union(joined.select(F.array_join("pieces.record", "\n")))
    line_end = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)"))
    return records.select(F.coalesce(line_end, "record").alias("record")).where("record <> ''")
