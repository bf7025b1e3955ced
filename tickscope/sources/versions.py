"""Tables and extracts that are rewritten without a moment in which rows are missing.

New rows go to a folder of their own. When it is complete, one small file is
added that names the folders which now make up the table: one for each of its
partitions, or one for all. Readers follow the newest such file, so a writer that
stops midway leaves the table as it was, and rows that are being replaced can be
read meanwhile. One writer at a time.

Folders that no longer count are removed after the next rewrite, if the same run
made them; those of earlier runs stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickscope.sources.files import file_system, names_in, read_text, write_text

#: What Spark writes as the value of a partition of nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Folders that this run made and that may be removed once they don't count any more.
_made: set[str] = set()


def current(path: str) -> dict | None:
    """``parts`` (partition -> folder) and notes of the newest complete version; None if there is none."""
    numbers = [n for n in names_in(f"{path}/current") if not n.startswith("_")]
    return json.loads(read_text(f"{path}/current/{numbers[-1]}")) if numbers else None


def switch(path: str, before: dict | None, after: dict) -> None:
    """Makes ``after`` the current version, then removes what neither it nor the one before uses."""
    number = before["number"] + 1 if before else 0
    write_text(f"{path}/current/{number:012d}", json.dumps({**after, "number": number}))
    used = {*after["parts"].values(), *(before["parts"].values() if before else ())}
    for folder in [f for f in _made if f.startswith(f"{path}/rows/") and f.rpartition("/")[2] not in used]:
        disk, place = file_system(folder)
        disk.delete_dir(place)
        _made.discard(folder)


def write_folder(path: str, write: Callable[[str], None]) -> str:
    """Lets ``write`` fill a new folder of the table; returns its name."""
    name = f"write={uuid.uuid4().hex[:12]}"
    _made.add(f"{path}/rows/{name}")
    write(f"{path}/rows/{name}")
    return name


def replace(rows: DataFrame, path: str, partition: str | None = None, emptied: Callable[[str], bool] = lambda value: False, **notes) -> None:
    """Puts ``rows`` in the place of the partitions that they belong to, or of the whole table without ``partition``.

    Partitions whose value, as text, ``emptied`` accepts go too, even if ``rows`` has
    none for them. ``notes`` are kept with the version. ``rows`` may read the table itself.
    """
    path = path.rstrip("/")
    before = current(path)
    if partition is None:
        parts = {"": write_folder(path, rows.write.parquet)}
    else:
        name = write_folder(path, rows.write.partitionBy(partition).parquet)
        kept = before["parts"].items() if before else ()
        parts = {p: f for p, f in kept if not emptied(p.partition("=")[2])}
        parts |= {p: name for p in names_in(f"{path}/rows/{name}") if p.startswith(f"{partition}=")}
    switch(path, before, {"schema": rows.schema.json(), "parts": parts, **notes})


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version of a table. If there is none: an empty table of ``schema``, or None."""
    return read_version(spark, path, current(path.rstrip("/")), schema)


def read_parts(spark: SparkSession, path: str, values: list[str | None]) -> DataFrame | None:
    """The current rows of those partitions whose value, as text, is among ``values``; None if there is no table yet.

    Folders of other partitions aren't even listed.
    """
    now = current(path.rstrip("/"))
    if now is None:
        return None
    wanted = {NULL_PARTITION if v is None else v for v in values}
    parts = {p: f for p, f in now["parts"].items() if unquote(p.partition("=")[2]) in wanted}
    return read_version(spark, path, {**now, "parts": parts})


def read_version(spark: SparkSession, path: str, now: dict | None, schema: StructType | None = None) -> DataFrame | None:
    """The version of a table that :func:`current` gave, with whose notes its rows agree."""
    path = path.rstrip("/")
    if now is None:
        return None if schema is None else spark.createDataFrame([], schema)
    schema = StructType.fromJson(json.loads(now["schema"]))
    places = [f"{path}/rows/{folder}/{part}".rstrip("/") for part, folder in now["parts"].items()]
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*places).select(*schema.names)
