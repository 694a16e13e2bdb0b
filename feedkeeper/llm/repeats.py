"""Removing passages that occur earlier in the corpus, found by recompression.

Each round of recompression gives runs of one symbol, then pairs of adjacent
symbols, a name of their own. The choice of pairs looks only at the two symbols
and names are content hashes, so equal passages get equal symbols everywhere
except near their ends, on every executor, without a shared dictionary.

A window of ``window`` words that occurs twice therefore holds the same
high-level symbol at the same place in both occurrences:

1. every window is assigned the highest symbol that its own words determine,
   and Spark finds the symbols that occur more than once;
2. only windows of shared symbols are compared, as hashes of all their words,
   and all but the earliest of equal windows are repeats;
3. the words that repeats cover are removed from the texts.

Documents travel in chunks of a few megabytes. A chunk sends each name once, so
a passage that a third of all documents share costs a row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.hashing import WordNames, mix, rolling, space_words

CHUNK_BYTES = 6_000_000
ROUNDS = 5
_NO_ID = np.iinfo(np.int64).min


def remove_repeats(documents: DataFrame, window: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Drop each word covered by a window of words that also starts earlier.

    Earlier means a smaller id, or the same id and an earlier start. Windows are
    judged on the input, not on what is left. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the other words,
    joined by one blank).

    NULL texts and texts without words give 0 words and an empty text. A NULL id
    counts as smaller than all others. Rows with the same id are copies of one
    document: a window at the same start in both isn't earlier in either. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(_pack, "chunk string, body binary")
        .repartition("chunk")
    )
    parcel = "bucket int, chunk string, names binary, at binary, id binary, start binary, known binary"
    shared = (
        chunks.mapInArrow(_send_symbols(window, buckets), "bucket int, chunk string, names binary")
        .groupBy("bucket").applyInArrow(_shared_symbols, "chunk string, bucket int, found binary")
    )
    repeated = (
        chunks.join(_by_chunk(shared), "chunk")
        .mapInArrow(_send_windows(window, buckets), parcel)
        .groupBy("bucket").applyInArrow(_repeated_windows, "chunk string, bucket int, found binary")
    )
    return chunks.join(_by_chunk(repeated), "chunk", "left").mapInArrow(
        _without_repeats(window), "doc_id long, n_words long, n_removed long, kept_text string")


def _by_chunk(answers: DataFrame) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "found")).alias("answers"))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed chunks, named by where they are read from."""
    from pyspark import TaskContext

    part, n, size, rows = TaskContext.get().partitionId(), 0, 0, []

    def chunk() -> pa.RecordBatch:
        body = pa.BufferOutputStream()
        table = pa.table({"id": pa.array([r[0] for r in rows], pa.int64()),
                          "text": pa.array([r[1] for r in rows], pa.large_binary())})
        with pa.ipc.new_stream(body, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        return pa.RecordBatch.from_pydict({"chunk": [f"{part}-{n}"], "body": [body.getvalue().to_pybytes()]})

    for batch in batches:
        for id_, text in zip(batch.column(0), batch.column(1)):
            rows.append((_NO_ID if id_.as_py() is None else id_.as_py(), text.as_py() or b""))
            size += len(rows[-1][1]) + 16
            if size >= CHUNK_BYTES:
                yield chunk()
                n, size, rows = n + 1, 0, []
    if rows:
        yield chunk()


class _Chunk:
    """The words of a chunk's documents in one row, with a gap before, between and after documents."""

    def __init__(self, body: bytes, names: WordNames | None = None):
        table = pa.ipc.open_stream(body).read_all()
        self.ids = table.column("id").to_numpy()
        self.words = [space_words(t) for t in table.column("text").to_pylist()]
        lengths = np.array([len(w) for w in self.words], np.int64)
        self.first = np.cumsum(lengths + 1) - lengths  # of each document's words
        self.size = int(lengths.sum() + len(lengths) + 1)
        self.lengths = lengths
        if names is not None:
            self.names = np.zeros(self.size, np.uint64)
            for at, words in zip(self.first, self.words):
                self.names[at:at + len(words)] = names.of(words)

    def windows(self, n: int) -> np.ndarray:
        """Where windows of n words start: none reaches over a gap."""
        room = np.maximum(self.lengths - n + 1, 0)
        return np.repeat(self.first - np.cumsum(room) + room, room) + np.arange(room.sum())


def _rounds(names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols of each round: name, first and last+1 word that the symbol depends on.

    Gaps between documents (name 0) join nothing, so no symbol depends on words
    of two documents alone.
    """
    starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    ends = np.r_[starts[1:], len(names)]
    length = (ends - starts).astype(np.uint64)
    gap = names[starts] == 0
    # A run ends where its neighbours differ, so it depends on them too.
    low, high = np.maximum(starts - 1, 0), np.minimum(ends + 1, len(names))
    names = np.where(gap, np.uint64(0), np.where(length > 1, mix(names[starts] + length), names[starts]))
    for k in range(1, ROUNDS + 1):
        side = mix(names + np.uint64(k)) & np.uint64(1)
        gap = names == 0
        joins = np.r_[(side[:-1] == 0) & (side[1:] == 1) & ~gap[:-1] & ~gap[1:], False]
        joined = np.r_[False, joins[:-1]]
        # A symbol that stays alone depends on the neighbour that it might have joined.
        low = np.where((side == 1) & ~gap & ~joined, np.r_[low[:1], low[:-1]], low)
        alone_high = np.where((side == 0) & ~gap, np.r_[high[1:], high[-1:]], high)
        high = np.where(joins, np.r_[high[1:], high[-1:]], alone_high)
        pair = mix(names * np.uint64(0x9E3779B97F4A7C15) + np.r_[names[1:], names[-1:]] + np.uint64(k))
        names = np.where(joins, pair, names)[~joined]
        low, high = low[~joined], high[~joined]
        yield names, low, high


def _symbols(names: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the highest, then leftmost, symbol that only its own words determine, and its place."""
    found, at, left = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64), np.arange(len(starts))
    for symbols, low, high in reversed([(names, np.arange(len(names)), np.arange(1, len(names) + 1)), *_rounds(names)]):
        k = np.minimum(np.searchsorted(low, starts[left]), len(low) - 1)
        fits = (low[k] >= starts[left]) & (high[k] <= starts[left] + window)
        found[left[fits]], at[left[fits]] = symbols[k[fits]], low[k[fits]]
        left = left[~fits]
    return found, at


def _split(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the names of each bucket."""
    bucket = ((names >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(bucket[part[0]]), part


def _send_symbols(window: int, buckets: int):
    def send(batches):
        names = WordNames()
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row["body"], names)
                symbols = np.unique(_symbols(chunk.names, chunk.windows(window), window)[0])
                parts = list(_split(symbols, buckets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts), pa.string()),
                     pa.array([symbols[p].tobytes() for _, p in parts], pa.binary())], ["bucket", "chunk", "names"])
    return send


def _shared_symbols(table: pa.Table) -> pa.Table:
    """For each chunk the places of those of its symbols that other chunks have too."""
    sent = [np.frombuffer(b, np.uint64) for b in table.column("names").to_pylist()]
    names = np.concatenate(sent)
    _, which, count = np.unique(names, return_inverse=True, return_counts=True)
    shared = np.split(count[which] > 1, np.cumsum([len(s) for s in sent])[:-1])
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                     "found": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _send_windows(window: int, buckets: int):
    def send(batches):
        names = WordNames()
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row["body"], names)
                starts = chunk.windows(window)
                symbols, at = _symbols(chunk.names, starts, window)
                symbols, which = np.unique(symbols, return_inverse=True)
                # Neighbouring windows hold one occurrence of their symbol.
                new = (np.diff(at, prepend=-1) != 0) | (np.diff(which, prepend=-1) != 0)
                shared = np.bincount(which[new], minlength=len(symbols)) > 1
                answers = {a["bucket"]: a["found"] for a in row["answers"]}
                for bucket, part in _split(symbols, buckets):
                    shared[part] |= np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(part)) > 0
                starts = starts[shared[which]]
                hashes = rolling(chunk.names, window)[starts]
                symbols = symbols[which[shared[which]]]
                doc = np.searchsorted(chunk.first, starts, "right") - 1
                # Of equal windows in the chunk only the first is sent; the others are known to repeat it.
                order = np.lexsort((starts - chunk.first[doc], chunk.ids[doc], hashes))
                new = np.r_[True, np.diff(hashes[order]) != 0] if len(order) else np.empty(0, bool)
                lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
                same = (chunk.ids[doc[order]] == chunk.ids[doc[lead]]) & (
                    starts[order] - chunk.first[doc[order]] == starts[lead] - chunk.first[doc[lead]])
                known, keep = np.sort(starts[order[~same]]), np.sort(order[same])
                parts = list(_split(symbols[keep], buckets)) or [(0, np.empty(0, np.int64))]
                columns = {k: [] for k in ("names", "at", "id", "start", "known")}
                for i, (_, part) in enumerate(parts):
                    part = keep[part]
                    columns["names"].append(hashes[part].tobytes())
                    columns["at"].append(_steps(starts[part]))
                    columns["id"].append(chunk.ids[doc[part]].tobytes())
                    columns["start"].append(_steps(starts[part] - chunk.first[doc[part]]))
                    columns["known"].append(_steps(known) if i == 0 else b"")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts), pa.string()),
                     *[pa.array(v, pa.binary()) for v in columns.values()]], ["bucket", "chunk", *columns])
    return send


def _steps(values: np.ndarray) -> bytes:
    """Differences compress far better than the values."""
    return np.diff(values, prepend=0).astype(np.int32).tobytes()


def _values(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)


def _repeated_windows(table: pa.Table) -> pa.Table:
    """For each chunk the places of windows that start earlier in some document."""
    rows = table.to_pylist()
    names = np.concatenate([np.frombuffer(r["names"], np.uint64) for r in rows])
    ids = np.concatenate([np.frombuffer(r["id"], np.int64) for r in rows])
    start = np.concatenate([_values(r["start"]) for r in rows])
    order = np.lexsort((start, ids, names))
    new = np.r_[True, np.diff(names[order]) != 0] if len(order) else np.empty(0, bool)
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    repeats = np.zeros(len(names), bool)
    repeats[order] = (ids[order] != ids[lead]) | (start[order] != start[lead])
    found, at = [], 0
    for r in rows:
        places = _values(r["at"])
        found.append(_steps(np.sort(np.r_[places[repeats[at:at + len(places)]], _values(r["known"])])))
        at += len(places)
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                     "found": pa.array(found, pa.binary())})


def _without_repeats(window: int):
    def finish(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row["body"])
                change = np.zeros(chunk.size + window + 1, np.int64)
                for answer in row["answers"] or []:
                    at = _values(answer["found"])
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                gone = np.cumsum(change) > 0
                out = []
                for id_, at, words in zip(chunk.ids.tolist(), chunk.first, chunk.words):
                    cut = gone[at:at + len(words)]
                    kept = words if not cut.any() else [words[i] for i in np.flatnonzero(~cut)]
                    out.append((None if id_ == _NO_ID else id_, len(words), len(words) - len(kept),
                                b" ".join(kept).decode()))
                ids, n, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return finish
