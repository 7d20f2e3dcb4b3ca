"""List, read and write files on executors. Paths are relative to a root URI."""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import chain, islice, takewhile

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

# Size thresholds for the text batches returned to Spark.
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 10_000

_WRITE_BUFFER_BYTES = 64 << 10

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)

SPLIT_TEXT_SCHEMA = pa.schema(
    {
        "header": pa.string(),
        "header_lines": pa.int64(),
        "text": pa.string(),
        "lines": pa.int64(),
    }
)


def resolve_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root_uri))


def list_folders(root_uri: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each folder in a listing into its entries and pass files through unchanged."""
    filesystem, root = resolve_filesystem(root_uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(LISTING_SCHEMA)
        for folder in batch["file_path"].filter(is_folder).to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder), recursive=recursive)
            )
            entries = {
                "file_path": [
                    posixpath.relpath(entry.path, root) for entry in file_infos
                ],
                "is_folder": [
                    entry.type == fs.FileType.Directory for entry in file_infos
                ],
                "size_bytes": [entry.size for entry in file_infos],
                "modified_micros": [
                    (entry.mtime_ns or 0) // 1000 for entry in file_infos
                ],
            }
            yield pa.record_batch(entries, schema=LISTING_SCHEMA)


def read_text_pieces(root_uri: str, batches: Batches) -> Batches:
    """For each file split, add the file's header and the complete lines that start within the split's byte range."""
    filesystem, root = resolve_filesystem(root_uri)
    for batch in batches:
        byte_ranges = zip(
            *(
                batch[name].to_pylist()
                for name in ("file_path", "piece_start", "piece_end")
            )
        )
        buffer, buffered_bytes = [], 0
        for num_read, (path, start, end) in enumerate(byte_ranges, start=1):
            with filesystem.open_input_file(posixpath.join(root, path)) as raw:
                buffer.append(_read_split(io.BufferedReader(raw), start, end))
            buffered_bytes += end - start
            if buffered_bytes >= _BATCH_BYTES or num_read == batch.num_rows:
                splits = batch.slice(num_read - len(buffer), len(buffer))
                texts = pa.RecordBatch.from_pylist(buffer, SPLIT_TEXT_SCHEMA)
                yield pa.record_batch(
                    splits.columns + texts.columns,
                    names=splits.schema.names + SPLIT_TEXT_SCHEMA.names,
                )
                buffer, buffered_bytes = [], 0


def _read_split(file: io.BufferedReader, start: int, end: int) -> dict:
    header, header_lines = b"", 0
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    while not header and (line := file.readline()):
        header = line.removesuffix(b"\n").removesuffix(b"\r")
        header_lines = header_lines + 1

    # A line that crosses a split boundary belongs to the split in which it starts.
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    body = (
        file.read(end - file.tell() - 1) + file.readline() if file.tell() < end else b""
    )
    return {
        "header": header.decode(errors="replace") or None,
        "header_lines": header_lines,
        "text": body.replace(b"\r\n", b"\n")
        .removesuffix(b"\r")
        .decode(errors="replace"),
        "lines": body.count(b"\n"),
    }


def read_named_fields(root_uri: str, names: list[str], batches: Batches) -> Batches:
    """Yield ``file_path`` and the named fields for every CSV record. Empty or missing fields are null."""
    filesystem, root = resolve_filesystem(root_uri)
    csv.field_size_limit(sys.maxsize)

    def read_records(path: str) -> Iterator[tuple]:
        with filesystem.open_input_file(posixpath.join(root, path)) as raw:
            records = filter(
                None,
                csv.reader(
                    io.TextIOWrapper(raw, "utf-8-sig", errors="replace", newline="")
                ),
            )
            header = [name.lower() for name in next(records, [])]
            indices = [
                header.index(name) if name in header else sys.maxsize for name in names
            ]
            for fields in records:
                yield path, *(
                    fields[index] or None if index < len(fields) else None
                    for index in indices
                )

    row_type = pa.struct(dict.fromkeys(["file_path", *names], pa.string()))
    rows = (
        row
        for batch in batches
        for path in batch["file_path"].to_pylist()
        for row in read_records(path)
    )
    while chunk := list(islice(rows, _BATCH_RECORDS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def write_text_files(root_uri: str, batches: Batches) -> Batches:
    """Write each ``chunk`` to its ``file_path``. An empty chunk marks the end of a file.

    Each file is written atomically, so task retries are safe.
    """
    filesystem, root = resolve_filesystem(root_uri)
    chunks = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["chunk"].to_pylist())
    )
    for path, first_chunk in chunks:
        target = posixpath.normpath(posixpath.join(root, path))
        if not target.startswith(f"{root}/"):
            raise ValueError(
                f"the path {path!r} leads out of the folder it is unpacked into"
            )
        temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as out:
            out.writelines(
                takewhile(len, chain([first_chunk], (chunk for _, chunk in chunks)))
            )
        filesystem.move(temp_path, target)
    yield from ()


def move_data_files(source_uri: str, target_uri: str, batches: Batches) -> Batches:
    """Move each listed folder's data files to the same path under the target. A retry moves any remaining files."""
    (filesystem, source), (_, target) = resolve_filesystem(
        source_uri
    ), resolve_filesystem(target_uri)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            filesystem.create_dir(posixpath.join(target, folder))
            for file in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(source, folder))
            ):
                if not file.base_name.startswith(("_", ".")):
                    filesystem.move(
                        file.path, posixpath.join(target, folder, file.base_name)
                    )
        yield batch
