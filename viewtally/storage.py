"""File and folder operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _to_java_array(spark: SparkSession, name: str, values: Sequence):
    array = spark.sparkContext._gateway.new_array(
        get_java_class(spark, name), len(values)
    )
    array[:] = values
    return array


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, _HADOOP_PATH_CLASS)(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, as Spark reports it for input files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        get_java_class(spark, _HADOOP_PATH_CLASS)(
            fs.makeQualified(hadoop_path).toString()
        )
        .toUri()
        .toString()
    )


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of a path, or the path itself if it is a root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (fs.makeQualified(hadoop_path).getParent() or hadoop_path).toString()


def is_same_file_system(spark: SparkSession, path: str, other: str) -> bool:
    return (
        _get_fs_and_path(spark, path)[0]
        .getUri()
        .equals(_get_fs_and_path(spark, other)[0].getUri())
    )


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries in sorted order, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_part_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each non-empty part file in a folder, in task order."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    sizes = {status.getPath().getName(): status.getLen() for status in statuses}
    part_names = (name for name in sizes if name.startswith("part-") and sizes[name])
    return {
        name: sizes[name]
        for name in sorted(part_names, key=lambda name: (len(name), name))
    }


def all_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the full paths of all files in a folder, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files, folders = [], [hadoop_path]
    for current_folder in folders:
        for status in fs.listStatus(current_folder):
            (folders if status.isDirectory() else files).append(status.getPath())
    return sorted(file.toString() for file in files)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files or folders within one file system, raising FileExistsError if a target exists."""
    if not targets:
        return
    fs, _ = _get_fs_and_path(spark, next(iter(targets)))
    path_class = get_java_class(spark, _HADOOP_PATH_CLASS)
    for source, target in targets.items():
        target_path = path_class(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see a partial write."""
    temp_path = join(folder, f"_draft-{uuid.uuid4().hex}")
    copy_merge_files(spark, temp_path, text.encode())
    move(spark, {temp_path: join(folder, name)})


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` by renaming ``source``, which must be on the same file system."""
    (fs, target_path), (_, source_path) = _get_fs_and_path(
        spark, target
    ), _get_fs_and_path(spark, source)
    if get_mounted_path(spark, target):
        # Unlike the FileContext rename below, this prevents stale checksums from being applied to the new file.
        local_fs = get_java_class(spark, "org.apache.hadoop.fs.LocalFileSystem")()
        local_fs.initialize(fs.getUri(), fs.getConf())
        if local_fs.isDirectory(target_path) or not local_fs.rename(
            source_path, target_path
        ):
            raise OSError(f"could not replace {target}")
        return
    rename_enum = "org.apache.hadoop.fs.Options$Rename"
    overwrite = _to_java_array(
        spark, rename_enum, [get_java_class(spark, rename_enum).valueOf("OVERWRITE")]
    )
    file_context_class = get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, target_path, overwrite
    )


def supports_concat(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_files(
    spark: SparkSession, path: str, sources: Sequence[str], at_once: int = 1000
) -> None:
    """Merge files into a new file in the same folder using the file system's native concat.

    The source files must be non-empty. Their contents are moved, not copied.
    """
    while len(sources) > at_once:
        groups = {
            f"{path}-{len(sources)}-{i}": sources[i : i + at_once]
            for i in range(0, len(sources), at_once)
        }
        for group in groups.items():
            concat_files(spark, *group)
        sources = list(groups)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()
    if sources:
        fs.concat(
            hadoop_path,
            _to_java_array(
                spark,
                _HADOOP_PATH_CLASS,
                [*map(get_java_class(spark, _HADOOP_PATH_CLASS), sources)],
            ),
        )


def copy_merge_files(
    spark: SparkSession, path: str, head: bytes, sources: Iterable[str] = ()
) -> None:
    """Create a file containing ``head`` followed by each source file, streamed through a small buffer."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(bytearray(head))
        for source in sources:
            source_fs, source_path = _get_fs_and_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
                    input_stream, output_stream, 1 << 20, False
                )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            get_java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


class TemporaryFolder:
    """A temporary folder with a unique random name; the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, within: str, hidden: bool = False):
        self.path = join(
            within, f"{'_' if hidden else ''}viewtally-scratch-{uuid.uuid4().hex}"
        )
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
