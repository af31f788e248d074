"""Compaction of the small files written by micro-batches, so that reads do not slow down as a table ages.

Compaction writes merged files alongside the original parts, then publishes them and a manifest of what they
replace in one atomic rename. A replaced part stays in place until all of the table's stream consumers have read it.
"""

import json
import math
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.session import map_in_parallel
from tillwatch.sources.folders import ConcurrentWriteError, Folder
from tillwatch.sources.tables import (
    MERGE_RECORD,
    MERGED,
    PARQUET_OPTIONS,
    AppendTable,
    Merge,
)

TARGET_FILE_BYTES = 128 * 2**20
GRACE_PERIOD = timedelta(minutes=10)
PARTS_BEFORE_TIDYING = 200


class StreamConsumer(NamedTuple):
    """A stream, identified by its checkpoint, that reads the parts whose names start with ``prefix``."""

    checkpoint: str
    prefix: str = ""


def compact(
    table: AppendTable,
    is_closed: Callable[[str], bool],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each partition whose value satisfies ``is_closed`` into files of about ``target_bytes``.

    Partitions that are already compacted are skipped.
    """
    candidates = {
        name: pieces
        for name, pieces in _group_by_partition(table).items()
        if is_closed(name.partition("=")[2])
    }
    _merge(table, candidates, target_bytes)


def compact_if_needed(
    table: AppendTable,
    consumers: Sequence[StreamConsumer] = (),
    grace: timedelta = GRACE_PERIOD,
) -> None:
    """Run table maintenance for an active stream.

    Once enough new parts accumulate, compact them with any undersized merged pieces. Always archive eligible parts.
    """
    compacted_parts = {piece.split("/")[0] for piece in table.last_merge().replaced}
    if (
        sum(f"part={part}" not in compacted_parts for part in table.parts())
        >= PARTS_BEFORE_TIDYING
    ):

        def needs_compaction(piece: str) -> bool:
            return (
                not piece.startswith(MERGED)
                or (table.folder / piece).size() < TARGET_FILE_BYTES
            )

        candidates = {
            name: list(filter(needs_compaction, pieces))
            for name, pieces in _group_by_partition(table).items()
        }
        _merge(table, candidates, TARGET_FILE_BYTES)
    retire(table, consumers, grace)


def retire(
    table: AppendTable,
    consumers: Sequence[StreamConsumer] = (),
    grace: timedelta = GRACE_PERIOD,
) -> None:
    """Archive the parts that all ``consumers`` have read and that were compacted at least ``grace`` ago.

    Streams no longer list archived parts. The grace period lets queries that started before the compaction finish.
    """
    replaced = table.last_merge().replaced
    cutoff = time.time() - grace.total_seconds()
    if min(replaced.values(), default=math.inf) > cutoff:
        return
    files = table.folder.glob(f"{table.piece_pattern()}/*.parquet")
    expired_files = {
        file
        for file in files
        if replaced.get(file.rpartition("/")[0], math.inf) <= cutoff
    }
    for checkpoint, prefix in consumers:
        consumer_files = {
            file for file in expired_files if file.startswith(f"part={prefix}")
        }
        expired_files -= consumer_files - _get_processed_files(
            Folder(table.spark, checkpoint), consumer_files
        )
    active_parts = {file.split("/")[0] for file in files if file not in expired_files}
    for part in sorted({file.split("/")[0] for file in expired_files} - active_parts):
        table.folder.retire(part)


def _group_by_partition(table: AppendTable) -> dict[str, list[str]]:
    pieces = defaultdict(list)
    for piece in table.pieces():
        pieces[piece.rpartition("/")[2] if table.partition_by else ""].append(piece)
    return pieces


def _merge(
    table: AppendTable, candidates: dict[str, list[str]], target_bytes: int
) -> None:
    """Merge each partition's candidate pieces into one. If two compactions run concurrently, one fails."""
    candidates = {
        name: pieces
        for name, pieces in candidates.items()
        if len(pieces) > 1 or (pieces and not pieces[0].startswith(MERGED))
    }
    if not candidates:
        return
    last = table.last_merge()
    input_pieces = {piece for pieces in candidates.values() for piece in pieces}
    if not input_pieces <= set(table.pieces()):
        raise ConcurrentWriteError(
            f"{table.path} has just been compacted by another job"
        )
    output_dir = f"{MERGED}/part={last.number + 1:010d}"
    parts = {f"part={part}" for part in table.parts()}
    with table.folder.staging() as staged:
        map_in_parallel(
            table.spark,
            lambda name: _rewrite(table, candidates[name], staged / name, target_bytes),
            candidates,
        )
        merged = [piece for piece in last.merged if piece not in input_pieces] + [
            f"{output_dir}/{name}".rstrip("/") for name in candidates
        ]
        replaced = last.replaced | dict.fromkeys(input_pieces, time.time())
        unarchived = {
            piece: replaced_at
            for piece, replaced_at in replaced.items()
            if piece.split("/")[0] in parts
        }
        staged.write_json(
            MERGE_RECORD, Merge(last.number + 1, merged, unarchived)._asdict()
        )
        staged.publish_as(table.folder / output_dir)


def _rewrite(
    table: AppendTable, pieces: Sequence[str], target: Folder, target_bytes: int
) -> None:
    """Rewrite ``pieces`` to ``target`` in a single scan with no shuffle.

    Schemas are merged to preserve columns that only some loads wrote. Each row also keeps its ``stored_at``.
    """
    folders = [table.folder / piece for piece in pieces]
    options = {
        "mergeSchema": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.parquet",
    }
    source_df = table.spark.read.options(**options).parquet(
        *(folder.path for folder in folders)
    )
    fields = {
        field.name: field
        for field in (
            *table.with_columns("stored_at timestamp").schema,
            *source_df.schema,
        )
    }
    df = (
        replace(table, schema=StructType(list(fields.values())))
        .read_pieces(pieces)
        .drop(table.partition_by or "")
    )
    if (
        num_files := math.ceil(sum(folder.size() for folder in folders) / target_bytes)
    ) > 1:
        num_files = min(num_files, len(source_df.inputFiles()))
    df.coalesce(num_files).write.options(**PARQUET_OPTIONS).parquet(target.path)


def _get_processed_files(checkpoint: Folder, files: set[str]) -> set[str]:
    """Return the subset of ``files`` (paths starting at ``part=``) that a stream's committed batches have read."""
    last_batch_id = max(map(int, (checkpoint / "commits").glob("[0-9]*")), default=-1)
    if not files or last_batch_id < 0:
        return set()
    spark, log_paths = checkpoint.spark, []
    # A batch's offset file has two header lines, followed by the position it reached in each source's file log.
    offsets = (
        spark.read.text(f"{checkpoint.path}/offsets/{last_batch_id}", wholetext=True)
        .first()[0]
        .splitlines()[2:]
    )
    for source_id, offset in enumerate(offsets):
        if offset != "-":
            log_paths += _log_files(
                checkpoint / f"sources/{source_id}", json.loads(offset)["logOffset"]
            )
    if not log_paths:
        return set()
    relative_path = F.regexp_extract("path", ".*/(part=.*)", 1)
    processed_df = (
        spark.read.schema("path string")
        .json(log_paths)
        .select(relative_path.alias("file"))
    )
    candidates_df = spark.createDataFrame(pa.table({"file": sorted(files)}))
    return {
        row.file
        for row in processed_df.join(F.broadcast(candidates_df), "file").collect()
    }


def _log_files(log_dir: Folder, last: int) -> list[str]:
    """Return a source's log files up to ``last``, from the latest ``.compact`` file, which covers all earlier ones."""
    entries = {
        int(name.removesuffix(".compact")): name for name in log_dir.glob("[0-9]*")
    }
    first = max(
        (
            offset
            for offset, name in entries.items()
            if offset <= last and name.endswith(".compact")
        ),
        default=0,
    )
    return [
        f"{log_dir.path}/{name}"
        for offset, name in entries.items()
        if first <= offset <= last
    ]
