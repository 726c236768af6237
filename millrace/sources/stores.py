"""Byte-level access to a file tree from inside Spark tasks."""

import hashlib
import os
import posixpath
import stat
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from millrace.sources import paths, s3

CHUNK_BYTES = 4 << 20

# In-progress writes are staged here, under the store root or in the target bucket.
STAGING_FOLDER = "_drafts"


class Entry(NamedTuple):
    """A file or directory in a listing. The size is ``None`` if it cannot be read, e.g. for a broken symlink.

    ``is_folder`` marks any entry that still needs listing, which may be limited to the key range ``(after, until]``.
    If only ``until`` is set, the entry is a single file whose metadata has not been fetched yet.
    """

    key: str
    is_folder: bool
    size_bytes: int | None = None
    modified_micros: int | None = None
    after: str | None = None
    until: str | None = None


class Location(NamedTuple):
    """A qualified path and its S3-compatible service, if any. Lightweight and contains no secrets."""

    root: str
    service: s3.S3Service | None = None

    def open(self) -> "Store":
        """Open the store at this location for use in a task."""
        return (
            BucketStore(self.root, self.service) if self.service else Store(self.root)
        )


def resolve_location(spark: SparkSession, path: "str | Location") -> Location:
    """Resolve a path to a ``Location``. S3 paths use the bucket's endpoint from the session's ``fs.s3a`` config."""
    if isinstance(path, Location):
        return path
    if path.partition("://")[0] in s3.SCHEMES:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

        def get_option(name: str) -> str | None:
            return hadoop_conf.get(
                f"fs.s3a.bucket.{urlsplit(path).netloc}.{name}"
            ) or hadoop_conf.get(f"fs.s3a.{name}")

        if endpoint := get_option("endpoint"):
            url = endpoint if "://" in endpoint else f"https://{endpoint}"
            return Location(
                path,
                s3.S3Service(
                    url, region=get_option("endpoint.region") or s3.S3Service.region
                ),
            )
    return Location(paths.qualify_path(spark, path))


def require_no_overlap(source: Location, target: Location, prefix: str = "") -> None:
    """Raise if ``prefix`` under ``target`` overlaps ``source``."""
    endpoints = {
        location.service and location.service.endpoint for location in (source, target)
    }
    if len(endpoints) == 1 and paths.overlap(
        source.root, posixpath.join(target.root, prefix.strip("/"))
    ):
        raise ValueError(f"The output {target.root} overlaps the input {source.root}.")


class Store:
    """A file store rooted at a qualified path. Each file's key is its verbatim relative path."""

    def __init__(self, root: str):
        scheme, _, path = root.partition(":")
        self.files, self.root = self._connect(scheme, path)

    def _connect(self, scheme: str, path: str) -> tuple[fs.FileSystem, str]:
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.strip("/")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme in s3.SCHEMES else scheme}:{quote(path, safe='/:@')}"
        )

    def path(self, key: str) -> str:
        """Resolve a key to its path in the underlying file system."""
        if key.startswith("/") or ".." in key.split("/"):
            raise PermissionError(f"The key {key!r} points outside the store.")
        return posixpath.join(self.root, key)

    def children(self, folder: Entry, split_threshold: int) -> Iterator[Entry]:
        """Yield entries covering an entire directory, including hidden and empty files.

        After ``split_threshold`` files, the rest may be yielded as pending entries for other tasks to list in parallel.
        """
        if isinstance(self.files, fs.LocalFileSystem):
            yield from (
                self._examined(folder.key)
                if folder.until
                else self._mounted_children(folder.key, split_threshold)
            )
            return
        for info in self.files.get_file_info(fs.FileSelector(self.path(folder.key))):
            modified = info.mtime_ns and info.mtime_ns // 1000
            yield Entry(
                posixpath.join(folder.key, info.base_name),
                not info.is_file,
                info.size,
                modified,
            )

    def walk(self, folder: str) -> Iterator[Entry]:
        """Recursively yield all files in a directory. The directory must be small enough for one task to list."""
        pending = [Entry(folder, True)]
        while pending:
            for entry in self.children(pending.pop(), sys.maxsize):
                if entry.is_folder:
                    pending.append(entry)
                else:
                    yield entry

    def _mounted_children(self, folder: str, split_threshold: int) -> Iterator[Entry]:
        """List a mounted directory lazily. Directory symlinks are not followed, since they could form cycles.

        Names are fetched in bulk, but each file size requires a separate ``stat`` call.
        """
        with os.scandir(self.path(folder)) as entries:
            for index, entry in enumerate(entries):
                key = posixpath.join(folder, entry.name)
                if entry.is_dir(follow_symlinks=False):
                    yield Entry(key, True)
                elif index >= split_threshold:
                    yield Entry(key, True, until=entry.name)
                else:
                    yield from self._examined(key)

    def _examined(self, key: str) -> list[Entry]:
        try:
            info = os.stat(self.path(key))
        except OSError:
            return [Entry(key, False)]
        return (
            [Entry(key, False, info.st_size, info.st_mtime_ns // 1000)]
            if stat.S_ISREG(info.st_mode)
            else []
        )

    def read(
        self, key: str, compression: str | None = None, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[bytes]:
        """Yield a file's contents in chunks, decompressing only if a codec is specified."""
        if compression and self.files.get_file_info(self.path(key)).size == 0:
            # Decoders accept zero-byte input, but a valid archive has a frame even when its content is empty.
            raise OSError("The archive is empty.")
        with self.files.open_input_stream(
            self.path(key), compression=compression
        ) as stream:
            while chunk := stream.read(chunk_bytes):
                yield chunk

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Write to a staging file, then move it to ``key``, so a failed or retried task leaves no partial target."""
        target = self.path(key)
        staging_path = f"{self._draft_folder(target)}/{uuid.uuid4().hex}"
        self._make_parent(staging_path)
        try:
            with self.files.open_output_stream(
                staging_path, compression=None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            self._make_parent(target)
            self.files.move(staging_path, target)
        except BaseException:
            with suppress(OSError):
                self.files.delete_file(staging_path)
            raise

    def _draft_folder(self, target: str) -> str:
        return self.path(STAGING_FOLDER)

    def _make_parent(self, path: str) -> None:
        self.files.create_dir(posixpath.dirname(path))

    def measure(self, key: str) -> tuple[int, str]:
        """Return the size and SHA-256 checksum of a file's raw bytes."""
        size, digest = 0, hashlib.sha256()
        for chunk in self.read(key):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()


class BucketStore(Store):
    """An S3-compatible store rooted at a prefix, a bucket, or ``s3://`` for all buckets."""

    def __init__(self, root: str, service: s3.S3Service):
        self.service, self._known_buckets = service, set()
        super().__init__(root)

    def _connect(self, scheme: str, path: str) -> tuple[fs.FileSystem, str]:
        return self.service.file_system(), path.strip("/")

    def children(self, folder: Entry, split_threshold: int) -> Iterator[Entry]:
        bucket, _, prefix = f"{self.path(folder.key).rstrip('/')}/".partition("/")
        if not bucket:
            yield from super().children(folder, split_threshold)
            return
        first_name, alphabet = None, set()
        for count, obj in enumerate(
            self.service.objects(bucket, prefix, prefix + (folder.after or "")), start=1
        ):
            name = obj.key.removeprefix(prefix)
            if folder.until is not None and name > folder.until:
                return
            # Skip directory markers: zero-byte objects whose keys end in a slash.
            if obj.size_bytes or not name.endswith("/"):
                yield Entry(
                    posixpath.join(folder.key, "") + name,
                    False,
                    obj.size_bytes,
                    obj.modified_micros,
                )
            first_name = first_name or name
            alphabet.update(name[len(os.path.commonprefix([first_name, name])) :])
            if count >= split_threshold:
                boundaries = [
                    name,
                    *s3.compute_split_keys(first_name, name, folder.until, alphabet),
                    folder.until,
                ]
                yield from (
                    folder._replace(after=after, until=until)
                    for after, until in pairwise(boundaries)
                )
                return

    def _draft_folder(self, target: str) -> str:
        return f"{self.root or target.partition('/')[0]}/{STAGING_FOLDER}"

    def _make_parent(self, path: str) -> None:
        """Create the bucket if it is missing. Object stores do not need parent directories."""
        if (bucket := path.partition("/")[0]) not in self._known_buckets:
            if self.files.get_file_info(bucket).type == fs.FileType.NotFound:
                self.files.create_dir(bucket)
            self._known_buckets.add(bucket)
