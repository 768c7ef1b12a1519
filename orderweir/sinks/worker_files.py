"""Write files to shared storage from Python workers, which have no access to the JVM."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from pyarrow import fs

BUFFER_BYTES = 1 << 20


class JsonLinesFile:
    """Buffered JSON Lines file that becomes visible to readers only once it is complete.

    `location` must include a URI scheme unless it is on a locally mounted file system. No file is
    created if no records are added.
    """

    def __init__(self, location: str):
        self._location = location
        self._stream = None

    def add(self, record: Mapping[str, Any]) -> None:
        """Append one record."""
        if self._stream is None:
            self._open()
        self._stream.write(json.dumps(record).encode() + b"\n")

    def close(self, publish: bool = True) -> None:
        """Flush and close the temporary file, then move it to its final path if `publish`."""
        if self._stream is not None:
            self._stream.close()
            if publish:
                self._files.move(self._draft, self._path)

    def _open(self) -> None:
        uri = (
            f"file:{self._location}"
            if self._location.startswith("/")
            else self._location
        )
        uri = quote(uri.replace("s3a://", "s3://", 1), safe="/:@=")
        self._files, self._path = fs.FileSystem.from_uri(uri)
        parent_dir = self._path.rpartition("/")[0]
        self._draft = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self._files.create_dir(parent_dir)
        self._stream = self._files.open_output_stream(
            self._draft, buffer_size=BUFFER_BYTES
        )
