"""Write bzip2-compressed JSON Lines using the native library, which is faster than Hadoop's port."""

from __future__ import annotations

import bz2
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotlens.runtime.files import Folder

# For stored tables up to this size, Python worker startup overhead outweighs the speedup.
NATIVE_ABOVE_BYTES = 4 << 20


def is_large(table: DataFrame) -> bool:
    """Return whether the table's input files are large enough to justify ``write_json_lines``."""
    total_bytes = 0
    for uri in table.inputFiles():
        total_bytes += Folder(table.sparkSession, unquote(uri)).size_in_bytes()
        if total_bytes > NATIVE_ABOVE_BYTES:
            return True
    return False


def write_json_lines(table: DataFrame, path: str) -> None:
    """Write one ``.json.bz2`` file per task to a new folder, matching Spark's JSON output.

    Each task holds one batch in memory at a time. Spark's text writer passes bytes through and
    appends a separator to each row, so the compressed stream is split at NUL bytes, which the
    writer restores as separators.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, buffer = bz2.BZ2Compressor(), b""
        for batch in batches:
            lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
            text = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))[
                0
            ].as_buffer()
            chunk, separator, buffer = (buffer + compressor.compress(text)).rpartition(
                b"\0"
            )
            if separator:
                yield pa.record_batch({"piece": [chunk]})
        # Append an empty bzip2 stream: it adds no content, and the final separator supplies its NUL.
        yield pa.record_batch(
            {"piece": [buffer + compressor.flush() + bz2.compress(b"")[:-1]]}
        )

    lines_df = table.selectExpr(r"binary(to_json(struct(*)) || '\n') AS line")
    chunks_df = lines_df.mapInArrow(compress, "piece binary").selectExpr(
        "string(piece)"
    )
    chunks_df.write.text(path, compression="none", lineSep="\0")
    spark = table.sparkSession
    for name in Folder(spark, path).entries():
        if name.endswith(".txt"):
            target = Folder(spark, f"{path}/{name.removesuffix('.txt')}.json.bz2")
            Folder(spark, f"{path}/{name}").move_to(target)
