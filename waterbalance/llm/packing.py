"""Training sequences packed from tokenised documents.

Every document is tokenised, ended with an end token and, only if it is longer
than a sequence, cut.  The pieces are packed best fit: longest first, each into
the fullest sequence it still fits.  Each task first packs its own pieces.
Sequences that are nearly full are done.  The others merge up a tree: a group
of tasks' underfull sequences meet in one task, where each is a single item of
the next best-fit round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm.byte_pairs import BytePairTokenizer
from waterbalance.session import stage

SEQUENCE = 2048       # tokens
END_TOKEN = 0
NEARLY_FULL = 8       # free tokens, at most, of a sequence that is left as it is
ITEMS_PER_TASK = 50_000   # underfull sequences, about, that meet in one task

PIECE = "piece:int,start:bigint,length:int,ids_crc32:bigint"
_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                              ("ids_crc32", pa.int64())]))


_LOADED: dict[str, BytePairTokenizer] = {}


def pieces(text: Column | str, tokenizer_file: str, size: int = SEQUENCE, end_token: int = END_TOKEN) -> Column:
    """Array column of each document's pieces: number from 0, tokens before
    it, length, and CRC-32 of its ids as little-endian 32-bit numbers.

    A document is its text's ids and one end token, so a null or empty text is
    one piece of one token.  Only a document longer than ``size`` is cut, from
    its end into whole sequences; its first piece takes what remains.
    """

    @F.arrow_udf(f"array<struct<{PIECE}>>")
    def cut(column: pa.Array) -> pa.Array:
        if tokenizer_file not in _LOADED:
            _LOADED[tokenizer_file] = BytePairTokenizer(tokenizer_file)
        rows = []
        for ids in _LOADED[tokenizer_file].of_texts(column):
            ids = np.append(ids, end_token).astype("<u4")
            cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
            rows.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b].tobytes())}
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(rows, _PIECES)

    return cut(text)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first, each into the fullest bin it fits: the bin of
    every item, and the fill of every bin."""
    bins = np.zeros(len(lengths), np.int64)
    free_bins: list[list[int]] = [[] for _ in range(size + 1)]
    present = 0  # bit f is set while a bin with f free tokens exists
    fill: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = present >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = free_bins[free].pop()
            if not free_bins[free]:
                present &= ~(1 << free)
        else:
            free, chosen = size, len(fill)
            fill.append(0)
        fill[chosen] += length
        bins[item] = chosen
        if free > length:
            free_bins[free - length].append(chosen)
            present |= 1 << (free - length)
    return bins, np.array(fill, np.int64)


def _pack_partition(size: int):
    """Arrow function that packs the sequences of a partition as items."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        filled = table["filled"].to_numpy()
        bins, fill = best_fit(filled, size)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(filled[order]) - filled[order]
        first = np.searchsorted(bins[order], np.arange(len(fill)))
        before -= np.repeat(before[first], np.diff(np.append(first, len(order))))
        members = table["members"].take(pa.array(order)).combine_chunks()
        members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
        count = pc.list_value_length(members).to_numpy(zero_copy_only=False)
        flat = members.flatten()
        names = [f.name for f in flat.type]
        columns = [flat.field(n) for n in names]
        at = names.index("offset")
        columns[at] = pa.array(columns[at].to_numpy() + np.repeat(before, count), pa.int32())
        ends = np.concatenate([[0], np.cumsum(count)])
        merged = pa.ListArray.from_arrays(pa.array(np.append(ends[first], ends[-1]), pa.int32()),
                                          pa.StructArray.from_arrays(columns, fields=list(flat.type)))
        for start in range(0, len(fill), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(fill[start:start + 10_000], pa.int32()), merged[start:start + 10_000]], ["filled", "members"])

    return pack


def pack(items: DataFrame, size: int = SEQUENCE, nearly_full: int = NEARLY_FULL,
         items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Pack rows with an integer ``length`` of 1 to ``size`` into sequences.

    Returns the rows with ``sequence_id`` (any distinct numbers) and
    ``offset``, the gapless place in the sequence.  An empty table gives none.
    """
    member = F.struct("*", F.lit(0).alias("offset"))
    open_ = items.select(F.col("length").cast("int").alias("filled"), F.array(member).alias("members"))
    schema = open_.schema
    done, tasks, before = [], None, None
    while True:
        packed = stage(open_.mapInArrow(_pack_partition(size), schema), "packed")
        underfull = F.col("filled") < size - nearly_full
        count = packed.where(underfull).count()
        # One task saw all that was left, or meeting others no longer helps.
        if tasks == 1 or count < 2 or before is not None and count > 0.99 * before:
            done.append(packed)
            break
        done.append(packed.where(~underfull))
        tasks, before = -(-count // items_per_task), count
        open_ = packed.where(underfull).repartition(tasks)
    whole = reduce(DataFrame.union, done).withColumn("sequence_id", F.monotonically_increasing_id())
    return whole.select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """Tokenise documents and pack them: one row per piece with the document's
    id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``offset`` and
    ``sequence_id``."""
    cut = docs.select(F.col(id_col).alias("id"), F.explode(pieces(F.col(text_col), tokenizer_file, size)).alias("p"))
    # Written first, so that no task holds a worker for tokens and one for packing at once.
    return pack(stage(cut.select("id", "p.*"), "pieces"), size).withColumnRenamed("id", id_col)
