"""Array files in the folder that the driver and all executors share."""

from __future__ import annotations

import mmap

import numpy as np
from pyarrow import fs


def make_folder(uri: str) -> str:
    """Create the folder, with those above it, and return its name."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return uri


def write_arrays(uri: str, arrays: list[np.ndarray]) -> None:
    """Write the arrays' bytes one after the other."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_output_stream(path) as file:
        for array in arrays:
            file.write(np.ascontiguousarray(array).view(np.uint8).data)


def map_bytes(uri: str) -> np.ndarray:
    """The file's bytes: memory-mapped from a mounted folder, read from other stores."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        if not store.get_file_info(path).size:
            return np.zeros(0, np.uint8)
        with open(path, "rb") as file:  # a mapping keeps no file open, so tables can have thousands
            return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), np.uint8)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), np.uint8)
