"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write: local disks, HDFS and
object stores. Only small marker files are read or written here, never table data.
"""

import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on any machine."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        # Fetch all names from the JVM as one string; a Py4J call per entry would be much slower.
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        if not paths:
            return []
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return f",{listing}".split(
            "," + join_path(paths[0].getParent().toString(), "")
        )[1:]

    def data_files(self, folder: str) -> list[str]:
        """Recursively list the Parquet files in ``folder`` and its partitions as relative paths."""
        names = sorted(
            name for name in self.names_in(folder) if not name.startswith(("_", "."))
        )
        partition_files = (
            join_path(name, file)
            for name in names
            if "=" in name
            for file in self.data_files(join_path(folder, name))
        )
        return [*(name for name in names if "=" not in name), *partition_files]

    def create(self, path: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        _write(self._fs.create(self._path(path), False), text)

    def update(self, path: str, text: str) -> None:
        """Atomically overwrite a small file, so readers never see a partial write."""
        target = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        scheme = self._fs.getUri().getScheme()
        if scheme == "file":
            raw_fs = self._fs.getRawFileSystem()
            _write(raw_fs.create(temp_path, False), text)
            if not raw_fs.rename(temp_path, target):
                raise OSError(f"{path} cannot be updated")
        elif scheme in ("hdfs", "viewfs"):
            hadoop = self._jvm.org.apache.hadoop.fs
            _write(self._fs.create(temp_path, False), text)
            rename_options = self._gateway.new_array(hadoop.Options.Rename, 1)
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(temp_path, target, rename_options)
        else:
            # Object store uploads are atomic: they become visible only once complete.
            _write(self._fs.create(target, True), text)

    def rename(self, source_path: str, path: str) -> None:
        """Rename a file or folder to ``path``, failing if the destination exists."""
        if self.exists(path) or not self._fs.rename(
            self._path(source_path), self._path(path)
        ):
            raise FileExistsError(f"{source_path} cannot become {path}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _write(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
