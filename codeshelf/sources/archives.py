"""Expand zip archives on the executors.

Each task opens the archives of its partition with the standard ``zipfile`` module and
emits one row per file member with its uncompressed bytes. Member paths are data only:
nothing is written to a path derived from a member name. An archive that is not a
readable zip yields one row with ``error`` set (and no members); an empty zip yields none.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EXPANDED_SCHEMA = (
    "path string, archive_name string, member_path string, size long, content binary, error string"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("archive_name", pa.string()),
        ("member_path", pa.string()),
        ("size", pa.int64()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)
# Bytes of member content buffered before an Arrow batch is handed back to Spark.
_BATCH_BYTES = 64 << 20


def _expand(batches: Iterator[pa.RecordBatch], with_content: bool) -> Iterator[pa.RecordBatch]:
    out = {name: [] for name in _ARROW_SCHEMA.names}
    held = 0

    def flush():
        nonlocal held
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        for values in out.values():
            values.clear()
        held = 0
        return batch

    def emit(path, member, size, content, error):
        out["path"].append(path)
        out["archive_name"].append(path.rsplit("/", 1)[-1])
        out["member_path"].append(member)
        out["size"].append(size)
        out["content"].append(content)
        out["error"].append(error)

    for batch in batches:
        cols = batch.to_pydict()
        for path, data in zip(cols["path"], cols["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(data or b""))
                infos = [i for i in archive.infolist() if not i.is_dir()]
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                emit(path, None, None, None, f"{type(exc).__name__}: {exc}")
                continue
            for info in infos:
                try:
                    content = archive.read(info) if with_content else None
                except Exception as exc:  # a damaged member is reported, not fatal
                    emit(path, info.filename, info.file_size, None, f"{type(exc).__name__}: {exc}")
                    continue
                emit(path, info.filename, info.file_size, content, None)
                held += len(content or b"")
                if held >= _BATCH_BYTES:
                    yield flush()
        if out["path"]:
            yield flush()
    if out["path"]:
        yield flush()


def expand_archive_rows(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """All members of all archives plus one error row per unreadable archive.

    ``archives`` needs ``path`` and ``content``. Columns: ``path, archive_name, member_path,
    size, content, error``.
    """
    source = archives.select("path", "content")
    return source.mapInArrow(lambda it: _expand(it, with_content), EXPANDED_SCHEMA)


def members(expanded: DataFrame) -> DataFrame:
    """Readable file members of the expanded archives."""
    return expanded.filter(F.col("error").isNull() & F.col("member_path").isNotNull())


def unreadable(expanded: DataFrame) -> DataFrame:
    """Archives (or members) that could not be read, with the reason."""
    return expanded.filter(F.col("error").isNotNull()).select("path", "archive_name", "member_path", "error")
