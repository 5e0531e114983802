"""Write binary files with Spark's built-in writer, which commits task output exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.sources.filesystem import Folder

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")


def write_binary(
    df: DataFrame,
    path: str,
    rows_per_file: int,
    get_file_names: Callable[[], Iterable[str]],
) -> None:
    """Write the `content` column to a new directory at `path`, visible only once complete.

    Each value must end in a zero byte. The text writer copies bytes unchanged but requires a line
    separator, so that byte is used as one. `get_file_names` is called after the write and returns
    the final file names in row order.
    """
    payload = F.substring("content", 1, F.length("content") - 1).cast("string")
    writer = df.select(payload).write.option("maxRecordsPerFile", rows_per_file)
    with Folder(df.sparkSession, path).draft() as staging_dir:
        writer.mode("append").text(staging_dir.path, compression="none", lineSep="\0")
        part_files = [name for name in staging_dir.names() if staging_dir.size_of(name)]
        part_files.sort(
            key=lambda name: tuple(
                map(int, _PART_FILE_PATTERN.fullmatch(name).groups())
            )
        )
        for name, final_name in zip(part_files, get_file_names()):
            staging_dir.rename(name, final_name)
