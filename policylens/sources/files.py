"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from policylens.runtime import generate_run_name


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()
        self.own_subfolders: set[str] = set()

    def _at(self, name: str):
        return self._path_class(self._root, name)

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = ".") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._at(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def create(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._root)

    def new_subfolder(self, prefix: str) -> str:
        """Generate and register a unique subdirectory name for the caller to write to."""
        name = generate_run_name(prefix)
        self.own_subfolders.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subdirectory from this instance's `new_subfolder`; raise KeyError for others."""
        self.own_subfolders.remove(name)
        self._system.delete(self._at(name), True)

    def move(self, name: str, new_name: str) -> None:
        self._system.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not move {self.uri}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._at(name)
        temp_path = self._path_class(
            target_path.getParent(), generate_run_name(".draft")
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
