"""Named arrays in one file of the shared folder, mapped into memory to read."""

from __future__ import annotations

import json

import numpy as np
from pyarrow import fs


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write under another name first, so that a half-written file is never read."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    layout, at = {}, 0
    for name, a in arrays.items():
        layout[name] = (a.dtype.str, len(a), at)
        at += -(-a.nbytes // 64) * 64
    head = json.dumps(layout).encode()
    head += b" " * (-(len(head) + 8) % 64)
    draft = f"{path}.{np.random.default_rng().integers(1 << 62):x}"
    with system.open_output_stream(draft) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(a.tobytes() + bytes(-a.nbytes % 64))
    system.move(draft, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped where the shared folder is mounted, else read."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
    else:
        with system.open_input_file(path) as f:
            data = np.frombuffer(f.read(), np.uint8)
    start = 8 + int.from_bytes(data[:8].tobytes(), "little")
    layout = json.loads(data[8:start].tobytes())
    return {name: data[start + at:start + at + n * np.dtype(kind).itemsize].view(kind)
            for name, (kind, n, at) in layout.items()}
