"""Directory listings and small marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def disable_local_checksums(spark: SparkSession) -> None:
    """Disable checksum files on the local file system, as they double the cost of small writes."""
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    fs_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._locate()).toString()

    def children(self, name: str = "") -> list[str]:
        """List the non-hidden entry names in this directory or its subdirectory ``name``."""
        path = self._locate(name)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(child for child in names if not child.startswith((".", "_")))

    def any_child(self, name: str) -> str | None:
        """Return one non-hidden entry of a subdirectory without fetching the full listing.

        The path is relative to this directory, or None if there is no such entry.
        """
        listing = self._fs.listStatusIterator(self._locate(name))
        while listing.hasNext():
            if not (child := listing.next().getPath().getName()).startswith((".", "_")):
                return f"{name}/{child}"
        return None

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or ()
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        path = self._locate(name)
        if not self._fs.exists(path):
            return ""
        stream = self._fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._locate(name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
