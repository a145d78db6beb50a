"""Single-object storage operations, called from within Spark tasks.

Spark's file sources skip empty and hidden files and can't write to a specific file name, so jobs
that move files use Arrow's file systems instead.
"""

import errno
import hashlib
import os
import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from feedweir.sources.file_systems import open_uri, resolve_shared_uri

CHUNK_BYTES = 1 << 20

# Exceptions that indicate a per-object failure rather than a job failure.
OBJECT_ERRORS = (OSError, pa.ArrowInvalid)

STAGING_PREFIX = ".feedweir-held-"
_PARTIAL_FOLDER = ".feedweir-partial"
_MISSING_FOLDER_ERRORS = (FileNotFoundError, NotADirectoryError)
# File systems that store a content type, and those with atomic uploads.
_CONTENT_TYPE_FILESYSTEMS = ("s3", "gcs", "abfs")
_ATOMIC_UPLOAD_FILESYSTEMS = ("s3", "gcs")


class UnaddressableKey(OSError):
    """The bucket or key cannot be mapped to a unique path in this store."""


class ListingEntry(NamedTuple):
    """An object or subdirectory in a listing. Subdirectory keys end in ``/``."""

    key: str
    size_bytes: int | None
    modified_micros: int | None
    is_folder: bool


def _scan_local(
    path: str, name_filter: Callable[[str], bool]
) -> Iterator[ListingEntry]:
    """Lazily list a local directory, calling ``stat`` only on entries that pass ``name_filter``."""
    try:
        entries = os.scandir(path)
    except OSError as error:
        if (
            isinstance(error, _MISSING_FOLDER_ERRORS)
            or error.errno == errno.ENAMETOOLONG
        ):
            return
        raise
    with entries:
        for entry in (entry for entry in entries if name_filter(entry.name)):
            with suppress(FileNotFoundError):
                stat = entry.stat()
                yield ListingEntry(
                    entry.name, stat.st_size, stat.st_mtime_ns // 1000, entry.is_dir()
                )


@dataclass
class ObjectStore:
    """An object store at ``root``, a path or URI whose immediate subdirectories are the buckets.

    The root is resolved the same way the active session resolves table paths. Keys map directly to
    file paths. Operations fail for keys with no valid path, such as ``a//b``, ``../a``, or ``a``
    alongside ``a/b`` on a hierarchical file system; ``EncodedStore`` supports those keys too. This
    prevents path traversal outside the root, so keys may come from untrusted events.

    Each task runs up to ``concurrency`` requests at once; increase it for remote stores.
    """

    root: str
    concurrency: int = 1

    def __post_init__(self) -> None:
        self._uri = resolve_shared_uri(SparkSession.active(), self.root)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_mount"}

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        return open_uri(self._uri)

    @property
    def _system(self) -> fs.FileSystem:
        return self._mount[0]

    def _names(
        self, bucket: str, folders: list[str], filename: str | None
    ) -> list[str]:
        """Return the validated path components from the root to a directory or file."""
        names = [bucket, *folders, *([] if filename is None else [filename])]
        if any(
            name in ("", ".", "..") or "/" in name or "\0" in name for name in names
        ):
            raise UnaddressableKey(f"{'/'.join(names)!r} is not a path in {self.root}")
        return names

    def _below_root(self, bucket: str, key: str, is_folder: bool = False) -> str:
        *folders, filename = key.split("/")
        names = self._names(bucket, folders, None if is_folder else filename)
        return "".join(f"/{name}" for name in names)

    def _path(self, bucket: str, key: str, is_folder: bool = False) -> str:
        return self._mount[1].rstrip("/") + self._below_root(bucket, key, is_folder)

    def uri(self, bucket: str, key: str) -> str:
        """Return the object's URI for use with Spark's built-in readers."""
        return self._uri.rstrip("/") + self._below_root(bucket, key)

    def _scan(
        self, path: str, name_filter: Callable[[str], bool]
    ) -> Iterator[ListingEntry]:
        if self._system.type_name == "local":
            return _scan_local(path, name_filter)
        try:
            file_infos = self._system.get_file_info(fs.FileSelector(path))
        except _MISSING_FOLDER_ERRORS:
            file_infos = []
        return (
            ListingEntry(
                info.base_name,
                info.size,
                (info.mtime_ns or 0) // 1000,
                not info.is_file,
            )
            for info in file_infos
            if name_filter(info.base_name)
        )

    def _segments(self, path: str, prefixes: tuple[str, ...]) -> Iterator[ListingEntry]:
        return self._scan(path, lambda name: name.startswith(prefixes))

    def children(
        self, bucket: str, folder: str, prefixes: tuple[str, ...] = ("",)
    ) -> Iterator[ListingEntry]:
        """List the direct children of ``folder`` whose names start with one of ``prefixes``.

        ``folder`` must be an empty string or end in ``/``. Entries are unordered. Local listings
        are streamed rather than loaded into memory.
        """
        try:
            entries = self._segments(
                self._path(bucket, folder, is_folder=True), prefixes
            )
        except UnaddressableKey:
            # A hierarchical file system has nothing at such a path, but an object store might.
            if self._system.type_name in _CONTENT_TYPE_FILESYSTEMS:
                raise
            entries = []
        return (
            entry._replace(key=folder + entry.key + "/" * entry.is_folder)
            for entry in entries
        )

    def exists(self, bucket: str, key: str) -> bool:
        return self._system.get_file_info(self._path(bucket, key)).is_file

    def open(self, bucket: str, key: str) -> pa.NativeFile:
        return self._system.open_input_file(self._path(bucket, key))

    def size(self, bucket: str, key: str) -> int:
        """Return an object's size in bytes. Raises if it cannot be opened for reading."""
        with self.open(bucket, key) as source:
            return source.size()

    def digest(self, bucket: str, key: str) -> tuple[int, str]:
        """Return an object's size and SHA-256 checksum, reading it in chunks."""
        checksum = hashlib.sha256()
        with self.open(bucket, key) as source:
            size = source.size()
            for offset in range(0, size, CHUNK_BYTES):
                checksum.update(source.read(min(CHUNK_BYTES, size - offset)))
        return size, checksum.hexdigest()

    @contextmanager
    def _publishing(self, bucket: str, key: str) -> Iterator[str]:
        """Yield a path to write to, whose content is published atomically under ``key``."""
        final_path = self._path(bucket, key)
        if self._system.type_name in _ATOMIC_UPLOAD_FILESYSTEMS:
            yield final_path
            return
        # Write outside the buckets so that listings don't need to filter out temporary files.
        temp_path = f"{self._mount[1].rstrip('/')}/{_PARTIAL_FOLDER}/{os.getpid() % 64}/{uuid4().hex}"
        for path in (temp_path, final_path):
            self._system.create_dir(path.rpartition("/")[0])
        try:
            yield temp_path
            self._system.move(temp_path, final_path)
        except OBJECT_ERRORS:
            if self._system.get_file_info(temp_path).is_file:
                self._system.delete_file(temp_path)
            raise

    @contextmanager
    def _writing(
        self, bucket: str, key: str, content_type: str | None
    ) -> Iterator[pa.NativeFile]:
        headers = {"Content-Type": content_type} if content_type else None
        with self._publishing(bucket, key) as path:
            with self._system.open_output_stream(
                path, compression=None, metadata=headers
            ) as sink:
                yield sink

    def put(
        self, bucket: str, key: str, content: bytes, content_type: str | None = None
    ) -> None:
        """Write an object, setting its ``content_type`` if the file system supports it."""
        with self._writing(bucket, key, content_type) as sink:
            sink.write(content)

    def copy(
        self,
        bucket: str,
        key: str,
        dest_bucket: str,
        dest_key: str,
        content_type: str | None = None,
    ) -> None:
        """Copy within the store. Data is streamed through the task only to set a content type."""
        if content_type and self._system.type_name in _CONTENT_TYPE_FILESYSTEMS:
            # Arrow completes an upload even when an error closes the stream. Upload to a staging
            # key first, then publish with a server-side copy, which preserves the content type.
            staging_key = f"{STAGING_PREFIX}{uuid4().hex}"
            try:
                with self._writing(dest_bucket, staging_key, content_type) as sink:
                    with self.open(bucket, key) as source:
                        shutil.copyfileobj(source, sink, 8 * CHUNK_BYTES)
                return self.copy(dest_bucket, staging_key, dest_bucket, dest_key)
            finally:
                self.release(dest_bucket, staging_key)
        with self._publishing(dest_bucket, dest_key) as path:
            self._system.copy_file(self._path(bucket, key), path)

    def release(self, bucket: str, key: str) -> None:
        """Delete a staged object. Raises if the key does not start with ``STAGING_PREFIX``."""
        if not key.startswith(STAGING_PREFIX):
            raise ValueError(f"{key} is not a temporary copy")
        self._system.delete_file(self._path(bucket, key))


class FolderStore(ObjectStore):
    """A store that reads from a single directory, regardless of the bucket name."""

    def _names(
        self, bucket: str, folders: list[str], filename: str | None
    ) -> list[str]:
        return super()._names(bucket, folders, filename)[1:]


class EncodedStore(ObjectStore):
    """A directory-backed store that supports arbitrary keys. Only this class may write to its root.

    Each key segment is URL-encoded and prefixed with ``d-`` (directory) or ``f-`` (file), so the
    two never collide. If a segment is too long for a file name, its leading chunks become nested
    ``c-`` directories.
    """

    _NAME_LENGTH = 200

    def _names(
        self, bucket: str, folders: list[str], filename: str | None
    ) -> list[str]:
        tagged_dirs = [("d-", folder) for folder in (bucket, *folders)]
        names = []
        for tag, segment in (
            tagged_dirs if filename is None else [*tagged_dirs, ("f-", filename)]
        ):
            remainder = quote(segment, safe="")
            while len(remainder) > self._NAME_LENGTH:
                names.append(f"c-{remainder[: self._NAME_LENGTH]}")
                remainder = remainder[self._NAME_LENGTH :]
            names.append(tag + remainder)
        return names

    def _segments(
        self, path: str, prefixes: tuple[str, ...], encoded_head: str = ""
    ) -> Iterator[ListingEntry]:
        def may_match_prefix(name: str) -> bool:
            return name.startswith("c-") or unquote(encoded_head + name[2:]).startswith(
                prefixes
            )

        for entry in self._scan(path, may_match_prefix):
            tag = entry.key[:2]
            encoded = encoded_head + entry.key[2:]
            if tag == "c-":
                yield from self._segments(f"{path}/{entry.key}", prefixes, encoded)
            elif tag in ("d-", "f-"):
                yield entry._replace(key=unquote(encoded))
            else:
                raise ValueError(
                    f"{path}/{entry.key} was not written by an EncodedStore"
                )
