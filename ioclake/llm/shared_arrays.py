"""Numpy arrays in the folder that all machines of a cluster share, memory-mapped by the tasks that read them."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write under a name of its own first, so that a repeated or lost task never leaves half a file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}-{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    store.move(part, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """Memory-map an array; from a store without a local path it is copied to the task's temporary folder first."""
    store, path = fs.FileSystem.from_uri(folder)
    file = f"{path}/{name}.npy"
    if not isinstance(store, fs.LocalFileSystem):
        copy = os.path.join(tempfile.mkdtemp(), f"{name}.npy")
        fs.copy_files(file, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        file = copy
    return np.load(file, mmap_mode="r")
