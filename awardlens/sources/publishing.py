"""Put finished files into a layer so that a stop at any point loses and repeats nothing.

New files are written to a folder of their own first. Renaming that folder is
the moment from which they count. Then they are moved to their places, one file
or one folder of replaced partitions at a time; whatever a stop leaves behind is moved by the next
:func:`complete`, which every change of the layer starts with. A layer has one
writer at a time. Readers skip folders whose names start with an underscore.

Partitions that were replaced are kept beside the layer, in a folder of its name
and ``-replaced``; clear it when they are no longer needed.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import SparkSession

APPEND, REPLACE = "append", "replace"
_OPEN, _STAGED = "_publishing", "_staged"


class _Folder:
    """File operations below one folder, on whatever file system it is."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(root.rstrip("/"))
        self._files = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.replaced = f"../{self._root.getName()}-replaced"

    def make(self) -> None:
        self._files.mkdirs(self._root)

    def at(self, name: str):
        return self._path(self._root, name) if name else self._root

    def exists(self, name: str) -> bool:
        return self._files.exists(self.at(name))

    def children(self, name: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._files.listStatus(self.at(name))) if self.exists(name) else []

    def files(self, name: str) -> list[str]:
        """Names of all data files below ``name``, relative to it.

        Lists level by level, without owners and permissions: to look those up,
        a local file system starts a process for every file.
        """
        if not self.exists(name):
            return []
        top = self._files.resolvePath(self.at(name)).toUri().getPath() + "/"
        found, listed, before = self._files.listStatus(self.at(name)), "", None
        while listed != before:  # until only files are left, which are listed as themselves
            paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
            before, listed = listed, self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString("\n")
            found = self._files.listStatus(paths)
        names = (path.partition(top)[2] for path in listed.split("\n"))
        return [name for name in names if name and not name.rpartition("/")[2].startswith(("_", "."))]

    def move(self, source: str, target: str) -> None:
        parent = target.rpartition("/")[0]
        if parent not in self._made:
            self._files.mkdirs(self.at(parent))
            self._made.add(parent)
        if not self._files.rename(self.at(source), self.at(target)):
            raise OSError(f"could not move {source} to {target} in {self._root}")

    def remove(self, name: str) -> None:
        self._files.delete(self.at(name), True)


def staging_dir(layer_dir: str) -> str:
    """A new folder for files to publish: whole partitions below ``replace``, further files below ``append``."""
    return f"{layer_dir.rstrip('/')}/{_STAGED}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, layer_dir: str, staged_dir: str) -> None:
    """Let the files in ``staged_dir`` count, and move them to their places in the layer."""
    layer, name = _Folder(spark, layer_dir), staged_dir.rpartition("/")[2]
    layer.move(f"{_STAGED}/{name}", f"{_OPEN}/{name}")
    _move_in(layer, name)
    layer.remove(f"{_OPEN}/{name}")  # made by this run, and empty by now


def complete(spark: SparkSession, layer_dir: str) -> None:
    """Move in what an earlier run published but did not get to move. Makes the layer's folder if there is none."""
    layer = _Folder(spark, layer_dir)
    layer.make()
    for name in layer.children(_OPEN):
        _move_in(layer, name)


def has_data(spark: SparkSession, layer_dir: str) -> bool:
    """Whether anything has been moved into the layer."""
    return any(not name.startswith(("_", ".")) for name in _Folder(spark, layer_dir).children(""))


def _folders(new: set[str], stored: set[str]) -> list[str]:
    """The fewest folders that hold all partitions ``new``, and none that is only ``stored``."""

    def around(partition: str) -> list[str]:
        return list(accumulate(partition.split("/"), "{}/{}".format))

    kept = {folder for partition in stored - new for folder in around(partition)}
    return sorted({next((f for f in around(partition) if f not in kept), partition) for partition in new})


def _partitions(layer: _Folder, name: str) -> set[str]:
    return {file.rpartition("/")[0] for file in layer.files(name)}


def _move_in(layer: _Folder, name: str) -> None:
    """Every step may be the last one before a stop, and is not repeated after it."""
    whole = f"{_OPEN}/{name}/{REPLACE}"
    new = _partitions(layer, whole)
    stored = {f"{top}/{p}".rstrip("/") for top in {p.partition("/")[0] for p in new} for p in _partitions(layer, top)}
    for folder in _folders(new, stored):
        if layer.exists(folder):
            layer.move(folder, f"{layer.replaced}/{name}/{folder}")
        layer.move(f"{whole}/{folder}", folder)
    further = f"{_OPEN}/{name}/{APPEND}"
    for file in layer.files(further):
        layer.move(f"{further}/{file}", file)
