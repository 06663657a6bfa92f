"""Small file operations on whatever storage Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """Names, short texts and removals under one path, through Spark's file system clients."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, name: str = "") -> list[str]:
        """Sorted names in a folder; none if it doesn't exist."""
        at = self._at(name)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(at)) if self._fs.exists(at) else []

    def read(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Write a file in one step, so that no reader sees half of it; an existing one is an error."""
        part = self._at(f"{name}.part")
        stream = self._fs.create(part, True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if self._fs.exists(self._at(name)) or not self._fs.rename(part, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)
