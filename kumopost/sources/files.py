"""Small-file I/O and renames on any Hadoop-compatible file system."""

import shutil
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Writer options for output staged for `move_in`. A local checksum file costs as much to create as the data file.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_PARALLEL_RENAMES = 16
# URI schemes where an OS-level rename overwrites an existing file.
_RENAME_REPLACES = ("file",)
_PARTITION_FILE_GLOB = "*=*/part-*"


class Files:
    """Hadoop FileSystem wrapper that resolves paths relative to a base directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if set(str(folder)) & set("*?[]{}\\"):
            raise ValueError(f"{folder} would be read as a glob, not as one folder")
        self.folder = folder
        self._spark = spark
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._fs = self._hadoop_path(str(folder)).getFileSystem(self._conf)

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self.folder}/{relative_path}")

    def _real_path(self):
        """Create the base directory if needed and resolve its path through any mount table."""
        self._fs.mkdirs(self._path(""))
        return self._fs.resolvePath(self._path(""))

    def uri(self) -> str:
        """Return the base directory's resolved URI, with scheme and authority, for use outside the JVM."""
        return self._real_path().toUri().toASCIIString()

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path(relative_path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, relative_path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a UTF-8 file. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.mkdirs(self._path(relative_path).getParent())
        if self.exists(relative_path) or not self._fs.rename(
            temp_path, self._path(relative_path)
        ):
            raise FileExistsError(
                f"another writer created {self.folder}/{relative_path}"
            )

    def move_in(self, staging_dir: str) -> None:
        """Move the single part file of each staged `<column>=<name>` partition to `<name>` in the base directory.

        Existing files are replaced atomically, so readers never see a partial or missing file.
        """
        staging_path = Files(self._spark, staging_dir)._real_path()
        target_path = self._real_path()
        fs = target_path.getFileSystem(self._conf)
        scheme = target_path.toUri().getScheme()
        if scheme in _RENAME_REPLACES:
            # Avoids a JVM call per file. Checksum files aren't moved, so other programs can safely rewrite the output.
            local_dir = Path(target_path.toUri().getPath())
            for part_file in Path(staging_path.toUri().getPath()).glob(
                _PARTITION_FILE_GLOB
            ):
                shutil.move(
                    part_file, local_dir / part_file.parent.name.partition("=")[2]
                )
            return
        rename_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE

        def move_file(status) -> None:
            src = status.getPath()
            dst = self._hadoop_path(
                target_path, src.getParent().getName().partition("=")[2]
            )
            if not fs.exists(dst) and fs.rename(src, dst):
                return
            if self._conf.get(f"fs.AbstractFileSystem.{scheme}.impl"):
                self._hadoop.FileContext.getFileContext(
                    target_path.toUri(), self._conf
                ).rename(src, dst, rename_options)
            else:
                # Object stores have no overwriting rename, but an upload only becomes visible once complete.
                self._hadoop.FileUtil.copy(fs, src, fs, dst, False, True, self._conf)

        part_file_glob = self._hadoop_path(staging_path, _PARTITION_FILE_GLOB)
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(move_file, fs.globStatus(part_file_glob)))

    @contextmanager
    def own_folder(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory and delete it recursively on exit."""
        temp_dir_name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir_name))
        try:
            yield f"{self.folder}/{temp_dir_name}"
        finally:
            self._fs.delete(self._path(temp_dir_name), True)
