"""File operations using the Hadoop FileSystem API, supporting any path that Spark can access."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

#: Write option that enables the ``_SUCCESS`` marker regardless of the cluster default.
SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PARTS_PER_LINK = 500


class FileEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    path: str
    size: int


def join(root: str, *names: str) -> str:
    """Join path segments onto ``root``, which may be a URI."""
    return posixpath.join(str(root), *names)


class Storage:
    """Wrapper around the Hadoop file systems configured for a Spark session.

    An instance only deletes folders that it allocated through ``new_folder``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._context = spark.sparkContext
        self._apache = spark._jvm.org.apache
        self._hadoop = self._apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _array(self, element_type, items: Sequence):
        array = self._context._gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array

    def _create(self, path: str):
        fs, hadoop_path = self._resolve(path)
        if self.scheme(path) == "file":
            # Use the raw file system to avoid writing hidden .crc files next to the output.
            fs = fs.getRawFileSystem()
        return closing(fs.create(hadoop_path))

    def scheme(self, path: str) -> str:
        """Return the file system scheme for ``path``, such as ``file`` or ``hdfs``."""
        return self._resolve(path)[0].getUri().getScheme()

    def mount_path(self, path: str) -> str:
        """Return the local OS path for a ``file`` path."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def is_finished(self, folder: str) -> bool:
        """Return whether ``folder`` has a ``_SUCCESS`` marker (see ``SUCCESS_MARKER_CONF``)."""
        return self.exists(join(folder, "_SUCCESS"))

    def entries(self, folder: str) -> list[FileEntry]:
        """List non-hidden entries sorted by name, or return an empty list for a missing folder."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in fs.listStatus(hadoop_path)
        }
        visible_names = sorted(
            name for name in sizes if not name.startswith(("_", "."))
        )
        return [
            FileEntry(name, join(folder, name), sizes[name]) for name in visible_names
        ]

    def fingerprint(self, path: str) -> str:
        """Fingerprint the files at or under ``path`` by path, size and modification time."""
        fs, hadoop_path = self._resolve(path)
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        files = self._spark.read.load(path, "binaryFile", recursiveFileLookup="true")
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return "files={} checksum={}".format(*files.agg(count("*"), checksum).first())

    def row_group_sizes(self, parquet_uri: str) -> list[int]:
        """Read each row group's uncompressed size in bytes from the Parquet file's footer."""
        parquet = self._apache.parquet.hadoop
        hadoop_path = self._path(self._context._jvm.java.net.URI(parquet_uri))
        input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, self._conf)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            row_groups = reader.getRowGroups()
            return [
                row_groups.get(index).getTotalByteSize()
                for index in range(row_groups.size())
            ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, path: str, content: str | bytes, replace: bool = True) -> None:
        """Write a small temp file and ``publish`` it, so readers never see a partial write."""
        folder, name = posixpath.split(path)
        temp_path = join(folder, f"_{name}-{uuid.uuid4().hex}")
        with self._create(temp_path) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.publish(temp_path, path, replace)

    def publish(self, temp_path: str, path: str, replace: bool = True) -> None:
        """Rename a completed file to ``path``. Fail if the target exists, unless ``replace``."""
        rename_enum = self._hadoop.Options.Rename
        target = self._path(path)
        file_context = self._hadoop.FileContext.getFileContext(
            target.getFileSystem(self._conf).getUri(), self._conf
        )
        option = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context.rename(
            self._path(temp_path), target, self._array(rename_enum, [option])
        )

    def copy_together(self, parts: Sequence[FileEntry], path: str) -> None:
        """Concatenate ``parts`` into a new file by streaming their bytes in order."""
        with self._create(path) as target:
            for part in parts:
                fs, hadoop_path = self._resolve(part.path)
                with closing(fs.open(hadoop_path)) as source:
                    source.transferTo(target)

    def can_link(self, path: str) -> bool:
        """Return whether the file system reports the concat support ``link_together`` requires."""
        fs, hadoop_path = self._resolve(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def link_together(self, parts: Sequence[FileEntry], path: str) -> None:
        """Merge ``parts`` into a new file in the same folder using native, zero-copy concat."""
        self.copy_together([], path)
        fs, hadoop_path = self._resolve(path)
        for start in range(0, len(parts), _PARTS_PER_LINK):
            sources = [
                self._path(part.path) for part in parts[start : start + _PARTS_PER_LINK]
            ]
            fs.concat(hadoop_path, self._array(self._path, sources))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under ``parent``, owned by this instance."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._own_folders.add(folder)
        return folder

    def owns(self, folder: str) -> bool:
        """Return whether ``folder`` was allocated by this instance's ``new_folder``."""
        return folder in self._own_folders

    def discard(self, folder: str) -> None:
        """Recursively delete a folder allocated by this instance's ``new_folder``."""
        if not self.owns(folder):
            raise ValueError(f"{folder} was not made by this run and is left alone")
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)
        self._own_folders.remove(folder)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging folder under ``parent`` and delete it on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.discard(folder)
