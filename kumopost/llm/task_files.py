"""Write files directly from tasks when Spark's writers can't produce the required file name or format."""

import hashlib
import uuid
from typing import BinaryIO

from pyarrow import fs

from kumopost.shipping import register_modules_by_value
from kumopost.sources.files import Files

register_modules_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that both support.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def arrow_uri(files: Files) -> str:
    """Return the Arrow URI that tasks use to open a folder. Unsupported schemes fail here, before any task runs."""
    scheme, _, rest = files.uri().partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"{files.folder} must lie on one of these file systems: {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


class Folder:
    """A folder on any file system that Arrow supports. It must be accessible from every executor."""

    def __init__(self, uri: str) -> None:
        self.system, self.path = fs.FileSystem.from_uri(uri)

    def open(self, name: str) -> BinaryIO:
        """Open a file for reading as raw bytes, without decompression."""
        return self.system.open_input_stream(f"{self.path}/{name}", compression=None)

    def holds(self, name: str) -> bool:
        """Return whether a file with this name exists in the folder."""
        return self.system.get_file_info(f"{self.path}/{name}").is_file


class Draft:
    """A file written under a unique temporary name, so that readers and task retries never see a partial write.

    Use it as a context manager: the temporary file is deleted on exit unless it was published.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._path = f"{folder.path}/_draft-{uuid.uuid4().hex}"
        folder.system.create_dir(folder.path)
        self._stream = folder.system.open_output_stream(
            self._path, compression=None, buffer_size=1 << 16
        )
        self.size = 0
        self.digest = hashlib.sha256()
        self._published = False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stream.close()
        if not self._published:
            self._folder.system.delete_file(self._path)

    def write(self, data: bytes) -> None:
        """Append bytes and update `size` and `digest`."""
        self._stream.write(data)
        self.digest.update(data)
        self.size += len(data)

    def publish(self, name: str) -> None:
        """Move the file to its final name, overwriting any existing version."""
        self._stream.close()
        self._folder.system.move(self._path, f"{self._folder.path}/{name}")
        self._published = True
