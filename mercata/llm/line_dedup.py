"""Remove lines that repeat across a corpus, also when a few characters differ.

Each line gets a MinHash signature over its character shingles. Lines that agree in
a whole band of the signature are candidates, and their shingles are compared
exactly before they are linked. Equal lines are one from the start, however short.
Linked lines form components, and only one line of each component stays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.components import connected_components
from mercata.llm.rows import (ROW, free_shuffles, once, sized, slices, stored, utf8, whole_rows,
                              with_rows)
from mercata.workspace import cut_lineage

#: Bytes of a shingle.
SHINGLE = 5
#: Bands and the hashes in each: of pairs with similarity 0.8, 99 in 100 share a band.
#: Lines that only have common shingles of their language in common hardly ever do, so
#: that the candidates of a line stay few as a corpus grows.
BANDS, BAND = 20, 7
SIMILARITY = 0.8
#: About how many lines, and bytes of them, are compared with each other at once.
CELL_LINES, CELL_BYTES = 1000, 1 << 20

#: Shingles that are counted in one matrix product.
_COLUMNS = 4096
_SIZE = BANDS * BAND
_NONE = np.iinfo("u8").max
#: The order in which each place of a signature asks the others; a fixed shuffle.
_ASK = np.random.default_rng(1).permuted(np.tile(np.arange(_SIZE), (_SIZE, 1)), axis=1)
#: Buckets with the same leading bits travel together, about so many of them at once.
_LEADING, _TOGETHER = 14, 1 << 20


def _lines(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Places and normal forms of the lines that aren't blank."""
    for at, line in enumerate(data.split(b"\n")):
        line = line.strip(b" \t\r")
        if line:
            yield at, line.lower()


def _number(line: bytes) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(line) - (1 << 63)


def _shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of some lines, each as one number, and the line that each belongs to."""
    lengths = np.array([len(line) for line in lines], "i8")
    ends = np.cumsum(lengths)
    size = int(lengths.sum())
    # Eight bytes from every place on, of which the first ones are the shingle.
    packed = np.ndarray(size, "u8", b"".join(lines) + bytes(8), strides=(1,)).copy()
    if sys.byteorder == "little":
        packed.byteswap(inplace=True)
    packed >>= np.uint64(64 - 8 * SHINGLE)
    across = (ends[:, None] - np.arange(1, SHINGLE)).ravel()
    own = np.ones(size, bool)
    own[across[across >= 0]] = False
    return packed[own], np.repeat(np.arange(len(lines)), np.maximum(lengths - SHINGLE + 1, 0))


def signature_bands(lines: list[bytes]) -> np.ndarray:
    """One row of ``BANDS`` hashes per line, none shorter than a shingle.

    A shingle is hashed once and falls into one place of the signature, which keeps
    its smallest hash. A place without shingles takes over another one, chosen alike
    for all lines, so that short lines too agree as often as they are similar.
    """
    shingles, owner = _shingles(lines)
    hashes = (shingles + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(32)
    least = np.full(len(lines) * _SIZE, _NONE, "u8")
    place = hashes - hashes // np.uint64(_SIZE) * np.uint64(_SIZE)  # much faster than %
    np.minimum.at(least, owner * _SIZE + place.view("i8"), hashes)
    filled = least.copy()
    empty = np.flatnonzero(least == _NONE)
    turn = 0
    while len(empty) and turn < _SIZE:
        # Few places are still empty after some turns, so more and more are taken at once.
        place = empty % _SIZE
        taken = least[(empty - place)[:, None] + _ASK[place, turn:max(1, 2 * turn)]]
        first = (taken != _NONE).argmax(axis=1)
        taken = taken[np.arange(len(empty)), first]
        filled[empty] = taken + (turn + first).astype("u8")
        empty = empty[taken == _NONE]
        turn = max(1, 2 * turn)
    filled = filled.reshape(-1, _SIZE)
    bands = np.tile(np.arange(BANDS, dtype="u8"), (len(lines), 1))
    for i in range(BAND):
        bands = (bands ^ filled[:, i::BAND]) * np.uint64(0x9E3779B97F4A7C15)
        bands ^= bands >> np.uint64(31)
    return bands.view("i8")


def _together(bucket: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    """One row for all pairs whose buckets have the same leading bits."""
    order = np.argsort(bucket)
    leading, starts = np.unique(bucket[order] >> 64 - _LEADING, return_index=True)
    starts = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.record_batch([pa.array(leading), *(pa.ListArray.from_arrays(starts, c[order])
                                                 for c in (bucket, line))],
                           names=["leading", "buckets", "lines"])


def shared_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, line) for the buckets with different lines, from rows sorted by ``leading``.

    Of buckets that may go on in the next batch only one line each is remembered, so
    memory doesn't follow the lines of a bucket. Such a line may come twice.
    """
    bucket = line = np.zeros(0, "i8")
    for batch in slices(batches):
        bucket = np.append(bucket, batch["buckets"].flatten())
        line = np.append(line, batch["lines"].flatten())
        order = np.argsort(bucket)
        bucket, line = bucket[order], line[order]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        mixed = np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts)
        mixed = np.repeat(mixed, np.diff(np.append(starts, len(bucket))))
        yield pa.record_batch([bucket[mixed], line[mixed]], names=["bucket", "line"])
        bucket, line = bucket[starts], line[starts]
        open_ = bucket >> 64 - _LEADING == batch["leading"][-1].as_py()
        bucket, line = bucket[open_], line[open_]


def _buckets(rows: DataFrame) -> DataFrame:
    """(bucket, line) for every band of a line that a different line has, too.

    A task signs most lines once only. A line shorter than a shingle is similar to equal
    ones only and needs no bands. Nearly all buckets hold a single line. To find the
    others, many pairs are sent in one row, which costs far less than a row for each.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        buckets, lines, n = [], [], 0
        for batch in slices(batches, 1 << 15):
            new = {_number(line): line for data in batch["data"].to_pylist()
                   for _, line in _lines(data) if len(line) >= SHINGLE}
            new = {number: line for number, line in new.items() if number not in seen}
            if len(seen) > 500_000:
                seen.clear()
            seen.update(new)
            if new:
                buckets.append(signature_bands(list(new.values())).ravel())
                lines.append(np.repeat(np.array(list(new), "i8"), BANDS))
                n += len(lines[-1])
            if n >= _TOGETHER:
                yield _together(np.concatenate(buckets), np.concatenate(lines))
                buckets, lines, n = [], [], 0
        if n:
            yield _together(np.concatenate(buckets), np.concatenate(lines))

    return (rows.select("data")
            .mapInArrow(sign, "leading bigint, buckets array<bigint>, lines array<bigint>")
            .repartition("leading").sortWithinPartitions("leading")
            .mapInArrow(shared_buckets, "bucket bigint, line bigint"))


def _candidates(buckets: DataFrame) -> DataFrame:
    """(bucket, line, first) for every line of a bucket but one, which is its ``first``.

    They are found in one pass over sorted rows, which needs no memory for a bucket,
    however many lines it holds. Where a bucket goes on in the next batch, a line may
    come twice.
    """
    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the bucket that the batch before ended with, and its first line
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, line = batch["bucket"].to_numpy(), batch["line"].to_numpy()
            order = np.lexsort((line, bucket))
            bucket, line = bucket[order], line[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            first = line[starts]
            if last and last[0] == bucket[0]:
                first[0] = last[1]
            last = bucket[-1], first[-1]
            first = np.repeat(first, np.diff(np.append(starts, len(bucket))))
            new = np.append(True, (bucket[1:] != bucket[:-1]) | (line[1:] != line[:-1]))
            new &= line != first
            yield pa.record_batch([pa.array(c[new]) for c in (bucket, line, first)],
                                  names=["bucket", "line", "first"])

    # One number to sort by is much faster than two.
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(follow, "bucket bigint, line bigint, first bigint"))


def _places(rows: DataFrame) -> DataFrame:
    """(line, doc_id, _row, at) for every line that isn't blank."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(_number(line), doc_id, row, at) for doc_id, row, data in zip(
                batch["doc_id"].to_pylist(), batch[ROW].to_pylist(), batch["data"].to_pylist())
                for at, line in _lines(data)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                  [pa.array([], pa.int64())] * 4,
                                  names=["line", "doc_id", ROW, "at"])

    return rows.mapInArrow(place, f"line bigint, doc_id bigint, {ROW} bigint, at bigint")


def _contents(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, content) of the ``wanted`` lines."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            found = {_number(line): line for data in batch["data"].to_pylist()
                     for _, line in _lines(data)}
            yield pa.record_batch([pa.array(list(found), pa.int64()),
                                   pa.array(list(found.values()), pa.binary())],
                                  names=["line", "content"])

    return (rows.select("data").mapInArrow(read, "line bigint, content binary")
            .join(sized(wanted), "line", "left_semi")
            .groupBy("line").agg(F.min("content").alias("content")))


def are_similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Whether the shingle sets of each two lines are similar enough."""
    def sets(lines: list[bytes]) -> np.ndarray:
        shingles, owner = _shingles(lines)
        members = np.sort(owner.astype("u8") << np.uint64(8 * SHINGLE) | shingles)
        return members[np.append(True, members[1:] != members[:-1])]

    def sizes(members: np.ndarray) -> np.ndarray:
        return np.bincount((members >> np.uint64(8 * SHINGLE)).astype("i8"), minlength=len(left))

    one, other = sets(left), sets(right)
    every = np.sort(np.append(one, other))
    both = sizes(every[1:][every[1:] == every[:-1]])
    return both >= SIMILARITY * (sizes(one) + sizes(other) - both)


def _similar(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of lines whose shingle sets are similar enough."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            good = are_similar(batch["left"].to_pylist(), batch["right"].to_pylist())
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(
                pa.array(good))

    left, right = (contents.select(F.col("line").alias(line), F.col("content").alias(side))
                   for line, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        compare, "a bigint, b bigint")


def similar_components(lines: list[bytes], components: np.ndarray) -> set[tuple[int, int]]:
    """The components (larger, smaller) that have a line each which are similar.

    Common shingles of all lines are counted by matrix products. Lines of the largest
    component need not be compared with each other.
    """
    shingles, owner = _shingles(lines)
    n = len(lines)
    bits = np.uint64(64 - 8 * SHINGLE)
    every = np.sort(shingles << bits | owner.astype("u8"))
    every = every[np.append(True, every[1:] != every[:-1])]
    owner = (every & (np.uint64(1) << bits) - np.uint64(1)).astype("i8")
    sizes = np.bincount(owner, minlength=n)
    new = np.append(True, every[1:] >> bits != every[:-1] >> bits)
    shared = ~(new & np.append(new[1:], True))
    column, owner = np.cumsum(new[shared]) - 1, owner[shared]

    known, own, found = np.unique(components, return_inverse=True, return_counts=True)
    rest = np.flatnonzero(own != found.argmax())
    both = np.zeros((len(rest), n))
    for start in range(0, len(column) and int(column[-1]) + 1, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        has = np.zeros((n, int(column[high - 1]) - start + 1), "f4")
        has[owner[low:high], column[low:high] - start] = 1
        both += has[rest] @ has.T
    good = both >= SIMILARITY * (sizes[rest, None] + sizes - both)
    one, other = np.nonzero(good & (own[rest, None] != own))
    one = own[rest[one]]
    other = own[other]
    return set(zip(known[np.maximum(one, other)].tolist(), known[np.minimum(one, other)].tolist()))


def _links_within(cells: DataFrame) -> DataFrame:
    """(a, b) for components with similar lines in one cell, from (cell, component, content)."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, lines, components = None, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            links = similar_components(lines, np.array(components, "i8")) if lines else ()
            if links:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)],
                                      names=["a", "b"])

        for batch in slices(batches, 1 << 20):
            for at, component, line in zip(*(batch[c].to_pylist()
                                             for c in ("cell", "component", "content"))):
                if at != cell:
                    yield from finish()
                    cell, lines, components = at, [], []
                lines.append(line)
                components.append(component)
        yield from finish()

    return (cells.select("cell", "component", "content").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint"))


def _cells(members: DataFrame, contents: DataFrame) -> DataFrame:
    """(cell, line, component) so that all lines of a bucket meet, if not yet in one component.

    ``members`` has (bucket, line, component). Most buckets are one cell. The lines of a
    larger one are dealt into parts, and each two parts are a cell, so a cell fits into
    memory and the cells of a bucket go to different tasks.
    """
    lengths = contents.select("line", F.octet_length("content").alias("length"))
    parts = F.ceil(F.greatest(F.count("*") / CELL_LINES, F.sum("length") / CELL_BYTES))
    open_ = (members.join(lengths, "line").groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  parts.cast("int").alias("parts"))
             .where("low < high").select("bucket", "parts"))
    part = F.pmod(F.xxhash64("line"), F.col("parts")).cast("int")
    return (members.join(open_, "bucket").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
                    .alias("cell"), "line", "component"))


def line_components(rows: DataFrame) -> DataFrame:
    """(line, component) for the lines in ``data`` that are similar to a different one.

    One line of each bucket is compared with the others, which puts most of them in one
    component. Buckets whose lines are then in several components are compared completely.
    There every line is sent once and not once for each line that it is compared with.
    """
    spark = rows.sparkSession
    members = cut_lineage(_candidates(_buckets(rows)))
    free_shuffles(spark)
    pairs = cut_lineage(members.select(F.col("line").alias("a"), F.col("first").alias("b"))
                        .distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    contents = stored(_contents(rows, cut_lineage(wanted)), "line-contents")
    free_shuffles(spark)
    known = cut_lineage(connected_components(_similar(pairs, contents)).select(
        F.col("id").alias("line"), "component"))
    free_shuffles(spark)
    members = cut_lineage(members.join(known, "line", "left").select(
        "bucket", "line", F.coalesce("component", "line").alias("component")))
    cells = _cells(members, contents).join(contents, "line")
    joined = cut_lineage(connected_components(_links_within(cells)).select(
        F.col("id").alias("component"), F.col("component").alias("root")))
    single = joined.select(F.col("component").alias("line"), F.col("root").alias("component"))
    return (known.join(joined, "component", "left")
            .select("line", F.coalesce("root", "component").alias("component"))
            .union(single.join(known, "line", "left_anti")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only one line left of each component of similar lines.

    A line is what stands between line ends. Lines are similar if the sets of their
    shingles, with A-Z as a-z and without outer white space, have a Jaccard similarity
    of 0.8 or more; a line shorter than a shingle is one shingle. The line that stays is
    the first one in the document with the smallest ``doc_id``. Blank lines only set
    others apart and stay. All columns are kept, and ``n_chars``, where there is one,
    becomes the length of the new text.

    A document that loses lines and has no word left is dropped; NULL and empty texts
    stay as they are. Rows that repeat a ``doc_id`` are documents of their own. ``docs``
    is read more than once and must give its rows in the same order each time, as
    files, tables and checkpoints do.
    """
    rows = with_rows(docs, F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("data"))
    components = line_components(rows)
    free_shuffles(docs.sparkSession)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW, "at")
    places = _places(rows).select("line", place.alias("place"))
    lines = places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeated = (lines.join(components, "line", "left").where("n > 1 or component is not null")
                .select("line", "first", F.coalesce("component", "line").alias("component")))
    repeated = cut_lineage(repeated)
    stays = repeated.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = cut_lineage(repeated.join(stays, "component").select("line", "stays"))
    gone = cut_lineage(places.join(sized(repeated), "line").where("place <> stays")
                       .groupBy(F.col(f"place.{ROW}").alias(ROW))
                       .agg(F.collect_list(F.col("place.at").cast("int")).alias("gone")))

    changed = whole_rows(docs, "text").join(sized(gone), ROW, "left").select(
        "own", "gone", "text", once(F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
        .alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    changed = (changed.select("own", "gone", once(text).alias("text"))
               .where(F.col("gone").isNull() | F.col("text").rlike(r"[^ \t-\r]")))
    new = {"text": F.col("text"),
           "n_chars": F.when(F.col("gone").isNull(), F.col("own.n_chars")).otherwise(
               F.length("text").cast("long")) if "n_chars" in docs.columns else None}
    return changed.select(*(new.get(c, F.col(f"own.`{c}`")).alias(c) for c in docs.columns))
