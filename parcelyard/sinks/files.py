"""Write text files with explicit file names, which Spark's built-in writers do not support.

Tasks write the lines to part files in parallel. One task per output file then renames its single part, or concatenates
its parts byte for byte. Both stages use Arrow file systems on the executors and are safe to retry after a failure.
"""

import posixpath
import re
import shutil
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.filesystem import FileSystem

# Spark's readers skip names that start with an underscore, so they never see uncommitted part files.
_PARTS_FOLDER = "_parts"
_COPY_BUFFER_BYTES = 8 << 20


def write_file(lines_df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame, which must be non-empty, to the text file ``path`` in partition order."""
    parent_dir, file_name = posixpath.split(path)
    _write_in_order(
        lines_df.toDF("line").withColumn("file_path", F.lit(file_name)),
        parent_dir or ".",
    )


def write_files(
    lines_df: DataFrame, root: str, sort_columns: Sequence[str] = ("line_no",)
) -> None:
    """Write each ``line`` to the file ``root/<file_path>``, sorted by ``sort_columns``. Other files are unchanged.

    The lines are range-partitioned, so a large file is sorted by many tasks and small files share a task.
    """
    sort_keys = ["file_path", *sort_columns]
    _write_in_order(
        lines_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), root
    )


def _write_in_order(lines_df: DataFrame, root: str) -> None:
    filesystem = FileSystem(lines_df.sparkSession, root)
    with filesystem.working_folder(root, _PARTS_FOLDER) as staging_dir:
        filesystem.make_folder(staging_dir)
        uri = re.sub("^s3[an]:", "s3:", filesystem.origin()) + quote(
            filesystem.absolute(staging_dir)
        )
        line_bytes = F.concat("line", F.lit("\n")).cast("binary").alias("text")
        parts_df = lines_df.select("file_path", line_bytes).mapInArrow(
            partial(_write_parts, uri), "file_path string, part string"
        )
        numbered_df = parts_df.select(
            "file_path", F.struct(F.spark_partition_id(), "part").alias("own")
        )
        files_df = numbered_df.groupBy("file_path").agg(
            F.sort_array(F.collect_list("own")).part.alias("parts")
        )
        files_df.mapInArrow(
            partial(_commit_files, uri), "file_path string"
        ).write.format("noop").mode("append").save()


def _write_parts(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = fs.FileSystem.from_uri(uri)
    for path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise ValueError(
                f"{path!r} is not a path below {posixpath.dirname(staging_dir)}"
            )
        part_path = f"{staging_dir}/{uuid4().hex}"
        with filesystem.open_output_stream(part_path) as output:
            for _, chunk in chunks:
                output.write(chunk)
        yield pa.record_batch({"file_path": [path], "part": [part_path]})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated bytes of each run of consecutive lines with the same target file."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        lines = batch["text"].to_numpy(zero_copy_only=False)
        for path, (start, end) in zip(
            path_runs.values.to_pylist(), pairwise([0, *path_runs.run_ends.to_pylist()])
        ):
            yield path, b"".join(lines[start:end])


def _commit_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = fs.FileSystem.from_uri(uri)

    def file_exists(path: str) -> bool:
        return filesystem.get_file_info(path).is_file

    def concat_parts(part_paths: list[str]) -> str:
        merged_path = f"{staging_dir}/{uuid4().hex}"
        with filesystem.open_output_stream(merged_path) as output:
            for part_path in part_paths:
                with filesystem.open_input_stream(part_path) as source:
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
        return merged_path

    for batch in batches:
        for path, part_paths in zip(
            batch["file_path"].to_pylist(), batch["parts"].to_pylist()
        ):
            target_path = posixpath.join(posixpath.dirname(staging_dir), path)
            staged_path = (
                part_paths[0] if len(part_paths) == 1 else concat_parts(part_paths)
            )
            filesystem.create_dir(posixpath.dirname(target_path))
            # A previous task attempt may have already moved the part file.
            if file_exists(staged_path) or not file_exists(target_path):
                filesystem.move(staged_path, target_path)
        yield batch.select(["file_path"])
