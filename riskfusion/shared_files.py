"""Index files on shared storage: one task writes a file and others read ranges of it, avoiding a shuffle."""

import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class SharedFiles:
    """A directory accessible to all executors through PyArrow: a shared mount, HDFS, S3, GCS or Azure storage."""

    uri: str

    def write(self, name: str, content: pa.Buffer) -> None:
        """Write the file atomically. Skip the write if an earlier task attempt already completed it."""
        file_system, directory = self._location()
        if (
            file_system.get_file_info(f"{directory}/{name}").type
            == fs.FileType.NotFound
        ):
            temp_path = f"{directory}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{directory}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open the file, memory-mapping it if locally mounted. Remote reads fetch only the requested byte ranges."""
        file_system, directory = self._location()
        if isinstance(file_system, fs.LocalFileSystem):
            return pa.memory_map(f"{directory}/{name}")
        return file_system.open_input_file(f"{directory}/{name}")

    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))
