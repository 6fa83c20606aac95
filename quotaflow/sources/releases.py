"""Tables that are replaced in one step and keep their earlier versions.

Every write goes to a folder of its own.  Readers see it only once a small release file
names it, and that file appears under its final name in one rename.  A write that breaks
off therefore changes nothing, several tables can change together, and returning to an
earlier version is one more release file.  Folders of earlier versions stay until the
storage's own retention removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RELEASES = "_releases"


@dataclass(frozen=True)
class Release:
    """The tables of a version, each with its folder under the root.

    ``number`` counts the release files and ``newest`` the versions published so far;
    ``version`` is the one that readers see, which may be an earlier one."""

    number: int
    version: int
    newest: int
    tables: dict[str, str]


class ConcurrentReleaseError(RuntimeError):
    """Another job published to the same root first; nothing was changed."""


def _files(spark: SparkSession, root: str) -> tuple[Any, Any, Any]:
    """Hadoop's path class, and the file system and folder of the release files."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root, RELEASES)
    return jvm.org.apache.hadoop.fs.Path, folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the release files under ``root``, in order."""
    _, fs, folder = _files(spark, root)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_")))


def read_release(spark: SparkSession, root: str, number: int) -> Release:
    path, fs, folder = _files(spark, root)
    stream = fs.open(path(folder, f"{number:012d}.json"))
    try:
        return Release(number, **json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def current_release(spark: SparkSession, root: str) -> Release | None:
    """What readers see now; None where nothing was published."""
    numbers = releases(spark, root)
    return read_release(spark, root, numbers[-1]) if numbers else None


def new_folder(table: str = "") -> str:
    """A fresh folder for a write to ``table``, relative to the root; no reader knows it yet."""
    return f"{table}/v-{uuid.uuid4().hex}".lstrip("/")


def _show(spark: SparkSession, root: str, release: Release) -> Release:
    """Write the release file under a draft name and rename it, which fails if its number is taken."""
    path, fs, folder = _files(spark, root)
    draft, final = path(folder, f"_{uuid.uuid4().hex}"), path(folder, f"{release.number:012d}.json")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps({"version": release.version, "newest": release.newest, "tables": release.tables}).encode()))
    stream.close()
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(final), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        raise ConcurrentReleaseError(f"release {release.number} of {root} exists already") from error
    return release


def publish(spark: SparkSession, root: str, tables: Mapping[str, str], after: Release | None = None) -> Release:
    """Show readers these folders from now on, all at once; tables not named keep theirs.

    ``after`` is the release that the tables were worked out from, by default the current
    one.  If another job has published since, this fails instead of undoing its work."""
    before = after or current_release(spark, root) or Release(0, 0, 0, {})
    return _show(spark, root, Release(before.number + 1, before.newest + 1, before.newest + 1, before.tables | dict(tables)))


def return_to(spark: SparkSession, root: str, version: int) -> Release:
    """Show readers an earlier version again, without writing its tables anew."""
    numbers = releases(spark, root)
    for number in reversed(numbers):
        if (found := read_release(spark, root, number)).version == version:
            newest = read_release(spark, root, numbers[-1]).newest
            return _show(spark, root, Release(numbers[-1] + 1, version, newest, found.tables))
    raise ValueError(f"{root} has no version {version}")
