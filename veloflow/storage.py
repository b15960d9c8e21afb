"""File access on shared storage (local, HDFS, S3 ...) through Arrow file systems."""

from __future__ import annotations


def filesystem(path: str):
    """(Arrow file system, path inside it) for a local path or a URI."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[len("file:"):].replace("///", "/", 1) \
            if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_bytes(path: str, data: bytes) -> None:
    fsys, inner = filesystem(path)
    fsys.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fsys.open_output_stream(inner) as out:
        out.write(data)


def make_dirs(path: str) -> None:
    fsys, inner = filesystem(path)
    fsys.create_dir(inner, recursive=True)
