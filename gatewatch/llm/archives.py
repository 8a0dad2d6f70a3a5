"""Reading records by range from stored members of ZIP packages.

A package holds WARC members and an index of their records, all stored without ZIP compression, so any
record can be read at its own offset. Only the directories at the end of the file are parsed;
ZIP64 packages and members over 4 GB are supported.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyarrow import NativeFile, fs

TAIL = 22 + (1 << 16)  # the end record and the longest comment


@dataclass
class Member:
    """A file in a package: ``start`` is where its bytes begin, and ``method`` 0 means stored."""

    name: str
    method: int
    start: int
    size: int


def open_file(path: str) -> NativeFile:
    """Open a path or URI of any storage that pyarrow knows, for reading by range."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def read_range(file: NativeFile, start: int, size: int) -> bytes:
    data = file.read_at(size, start)
    if len(data) != size:
        raise ValueError(f"the package ends within bytes {start} to {start + size}")
    return data


def members(file: NativeFile) -> list[Member]:
    """Parse the central directory, by way of the ZIP64 end record where there is one."""
    length = file.size()
    base = max(0, length - TAIL)
    tail = read_range(file, base, length - base)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, size, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        magic, _, at, _ = struct.unpack("<4sIQI", read_range(file, base + end - 20, 20))
        if magic != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        count, size, start = struct.unpack("<QQQ", read_range(file, at, 56)[32:56])
    directory, found, at = read_range(file, start, size), [], 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("the central directory is damaged")
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        n_name_here, n_extra_here = struct.unpack("<HH", read_range(file, header + 26, 4))
        found.append(Member(name, method, header + 30 + n_name_here + n_extra_here, packed))
        at += 46 + n_name + n_extra + n_comment
    return found


def stored_member(found: list[Member], name: str) -> Member:
    """The member of that name, which must be stored to be read by range."""
    for member in found:
        if member.name == name:
            if member.method:
                raise ValueError(f"{name} is compressed as a whole and can't be read by range")
            return member
    raise ValueError(f"the package has no {name}")
