"""Read and write shard files directly from tasks, in a folder accessible to all executors."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_shard_file(folder: str, shard_bytes: np.ndarray) -> str:
    """Write a shard and return its filename, which is unique so retries never overwrite a file."""
    filesystem, path = _get_fs_and_path(folder)
    filename = f"{uuid.uuid4().hex}.trie"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{filename}") as stream:
        stream.write(shard_bytes)
    return filename


def mmap_shard_file(folder: str, filename: str) -> np.ndarray:
    """Memory-map a shard file. Files in object stores can't be mapped and are read instead."""
    filesystem, path = _get_fs_and_path(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (pa.memory_map if is_local else filesystem.open_input_file)(
        f"{path}/{filename}"
    ) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)


def _get_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
