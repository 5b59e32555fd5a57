"""Steps on single files and folders, on the file system that Spark itself uses for an address.

An address without a scheme means the session's default file system, as in
``spark.read``.  Every scheme that the session can read works here too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder at ``address``."""

    def __init__(self, spark: SparkSession, address: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        path = self._hadoop.Path(address)
        self._fs = path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(path)

    @property
    def address(self) -> str:
        """The full address, scheme included."""
        return self._path.toString().rstrip("/")

    def _inside(self, name: str):
        return self._hadoop.Path(f"{self.address}/{name}" if name else self.address)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._inside(name))

    def files(self) -> Iterator[str]:
        """Relative paths of all files below, listed lazily."""
        found = self._fs.listFiles(self._path, True)
        while found.hasNext():
            yield found.next().getPath().toString()[len(self.address) + 1 :]

    def names(self) -> list[str]:
        """Names of the files and folders directly inside; none if the folder does not exist."""
        return [found.getPath().getName() for found in self._fs.listStatus(self._path)] if self.exists() else []

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._inside(name))

    def move_out(self, name: str, target: Folder, new_name: str) -> None:
        """Rename a file into ``target``, replacing one of that name there."""
        replace = getattr(self._hadoop, "Options$Rename").OVERWRITE
        options = self._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 1)
        options[0] = replace
        context = self._hadoop.FileContext.getFileContext(self._path.toUri(), self._conf)
        context.rename(self._inside(name), target._inside(new_name), options)

    def rename(self, address: str) -> bool:
        """Give this folder a new address, in one step, unless something is there already; False if so."""
        target, owner = Folder(self._spark, address), f"_{uuid.uuid4().hex}"
        self._fs.mkdirs(target._path.getParent())
        self.create(owner)  # tells whose folder it is if two are renamed at once
        options = self._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        context = self._hadoop.FileContext.getFileContext(self._path.toUri(), self._conf)
        try:
            context.rename(self._path, target._path, options)
        except Py4JJavaError:
            if not target.exists():
                raise
        return target.exists(owner)

    def delete(self) -> None:
        """Remove the folder with all it holds; only for folders that the caller made."""
        self._fs.delete(self._path, True)
