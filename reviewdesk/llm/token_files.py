"""Token ids of a corpus in compressed binary files.

Documents are encoded in ascending order of doc_id and their ids written one after the other, each
document followed by an end id.  A file set is a Parquet folder, so that any store that Spark writes to can
hold it and a stopped run leaves nothing half-written.  Each row is one *part*, whole documents with
about ``PART_IDS`` ids:

    shard, part   place in the corpus: parts are in order of shard, then part
    doc_ids, ends its documents, and where in the part each one's ids end
    blocks        the ids, as described below, in little-endian order

``blocks`` holds frames of up to ``BLOCK`` ids.  A frame stores its least id and every id's distance from it in
the number of bits that makes the frame smallest; that width fits most of the distances,
and the high bits of the others are kept in a list of exceptions.  An index of where
frames begin comes first, so a reader can go to any place in a part:

    uint32 number of ids, uint32 number of frames, uint32[] start of each frame in bytes
    frame: uint32 least id, uint16 width, uint16 exceptions,
           packed distances, uint16[] places of the exceptions, uint32[] their high bits

Defined cases: a missing text is an empty one and holds just the end id; documents without
doc_id come first; rows that repeat are all written; an empty table gives an empty file set.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewdesk.llm.corpus import slices, table, whole_text
from reviewdesk.session import fresh_work_path

BLOCK = 4096
PART_IDS = 1 << 20
#: Characters encoded at a time.
SLICE_CHARS = 1 << 23
PART_SCHEMA = "shard int, part int, doc_ids array<long>, ends array<long>, blocks binary"
#: Bits that an exception costs.
EXCEPTION = 16 + 32

#: The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, these for others.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE = chr(BYTE_LETTERS[32])
#: Where the Latin letters end that every Unicode version counts as letters.
LATIN_END = "\u0250"


def pack_ids(ids: np.ndarray) -> bytes:
    """``ids`` (uint32) as an index and frames."""
    frames = []
    for at in range(0, len(ids), BLOCK):
        frame = ids[at : at + BLOCK]
        least = frame.min()
        far = frame - least
        # How many distances need more than w bits, for w from 0 to 32.
        longer = len(far) - np.cumsum(np.bincount(np.frexp(far.astype(np.float64))[1], minlength=33))
        width = int(np.argmin(len(far) * np.arange(33) + EXCEPTION * longer))
        bits = np.unpackbits(far.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        places = np.flatnonzero(far.astype(np.uint64) >> np.uint64(width))
        high = (far[places].astype(np.uint64) >> np.uint64(width)).astype("<u4")
        head = np.array([least], "<u4").tobytes() + np.array([width, len(places)], "<u2").tobytes()
        frames.append(head + np.packbits(bits, bitorder="little").tobytes() + places.astype("<u2").tobytes() + high.tobytes())
    first = 4 * (2 + len(frames))
    starts = np.cumsum([first, *map(len, frames)])[:-1]
    return np.array([len(ids), len(frames), *starts], "<u4").tobytes() + b"".join(frames)


def unpack_ids(blocks: bytes) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    n, frames = np.frombuffer(blocks, "<u4", 2)
    ids = np.empty(n, np.uint32)
    for k, start in enumerate(np.frombuffer(blocks, "<u4", frames, 8).tolist()):
        out = ids[k * BLOCK : (k + 1) * BLOCK]
        least = np.frombuffer(blocks, "<u4", 1, start)[0]
        width, exceptions = np.frombuffer(blocks, "<u2", 2, start + 4).tolist()
        size = (len(out) * width + 7) // 8
        packed = np.frombuffer(blocks, np.uint8, size, start + 8)
        whole = np.zeros((len(out), 32), np.uint8)
        whole[:, :width] = np.unpackbits(packed, count=len(out) * width, bitorder="little").reshape(len(out), width)
        far = np.packbits(whole, axis=1, bitorder="little").view("<u4")[:, 0]
        places = np.frombuffer(blocks, "<u2", exceptions, start + 8 + size)
        high = np.frombuffer(blocks, "<u4", exceptions, start + 8 + size + 2 * exceptions)
        far[places] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
        out[:] = far + least
    return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word about once.

    The tokenizer never joins a space or line end to what stands before it, so a text is made of the pieces
    that these begin, and equal pieces have equal ids.  Only where one lies inside a longer
    run of white space does the run's end matter; such texts go to the tokenizer whole, as do those that hold a
    special token's name, which counts as that token.
    """

    KNOWN = 1_000_000
    AT_ONCE = 200
    INSIDE_RUN = r"\s[ \n](\s|$)".replace(r"\s", "[" + "".join(filter(str.isspace, map(chr, range(0x3001)))) + "]")

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        (self.tab,), (self.line_end,) = self._ids("\t"), self._ids("\n").tolist()
        self.ends = {mark: self._ids(mark).tobytes() for mark in ",."}
        self.known: dict[str, bytes] = {}
        # A text's first piece has no space before it.
        self.first = lru_cache(self.KNOWN // 100)(lambda piece: self._ids(piece).tobytes())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @staticmethod
    def _written(piece: str) -> str:
        return piece if piece[:1] == "\n" else " " + piece

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of letters with or without a comma or full stop one by one, others side by side."""
        known, tokenize, words, others = self.known, self.tokenizer.model.tokenize, [], []
        flat, sizes = [], []
        for piece in pieces:
            word = piece[:-1] if piece[-1:] in self.ends else piece
            on_new_line = word[:1] == "\n"
            word = word[on_new_line:]
            if word.isalpha() and (word.isascii() or max(word) < LATIN_END):
                # Letters, with a space before them if there is one, are one unit to the tokenizer, so its model takes them directly.
                text = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                tokens = tokenize(text if on_new_line else SPACE + text)
                if on_new_line:
                    flat.append(self.line_end)
                flat += [token.id for token in tokens]
                words.append(piece)
                sizes.append(4 * (len(tokens) + on_new_line))
            elif not piece or piece[-1].isspace() or "\t" in piece:
                known[piece] = self._ids(self._written(piece)).tobytes()
            else:
                others.append(piece)
        data, start = np.array(flat, "<u4").tobytes(), 0
        for piece, size in zip(words, sizes):
            known[piece] = data[start : start + size] + self.ends.get(piece[-1:], b"")
            start += size
        for at in range(0, len(others), self.AT_ONCE):
            some = others[at : at + self.AT_ONCE]
            ids = self._ids("\t".join(map(self._written, some)))
            ends = [*(4 * np.flatnonzero(ids == self.tab)).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for piece, end in zip(some, ends, strict=True):
                known[piece] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian uint32."""
        column = pa.array(texts, pa.large_string())
        apart = reduce(pc.or_, [pc.match_substring(column, name) for name in self.special], pc.match_substring_regex(column, self.INSIDE_RUN))
        whole = set(np.flatnonzero(apart.to_numpy(zero_copy_only=False)).tolist())
        split = pc.split_pattern(pc.replace_substring(pc.if_else(apart, "", column), "\n", " \n"), " ")
        first, coded = split.offsets.to_numpy()[:-1], split.values.dictionary_encode()
        rest = np.ones(len(coded), bool)
        rest[first] = False
        which = coded.indices.to_numpy()
        used = np.zeros(len(coded.dictionary), bool)
        used[which[rest]] = True
        pieces = coded.dictionary.filter(pa.array(used)).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.KNOWN:
            self.known.clear()
        found = list(map(self.known.get, pieces))
        self._learn([piece for piece, ids in zip(pieces, found) if ids is None])
        found = [ids or self.known[piece] for piece, ids in zip(pieces, found)]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.zeros(len(used), np.int64)
        sizes[used] = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        # The ids of all pieces in order: each piece's place in ``ids``, counted on from its start.
        n = np.where(rest, sizes[which], 0)
        ends = np.cumsum(n)
        placed = ids[np.arange(n.sum()) + np.repeat(starts[which] - (ends - n), n)]
        bounds = [*(ends[first] - n[first]).tolist(), len(placed)]
        heads = split.values.take(pa.array(first)).to_pylist()
        starts = [self._ids(text).tobytes() if i in whole else self.first(heads[i]) for i, text in enumerate(texts)]
        return [start + placed[a:b].tobytes() for start, a, b in zip(starts, bounds, bounds[1:])]


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder, with the words it knows, for all tasks of a worker process."""
    return TextEncoder(path)


def _writer(tokenizer: str, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, part = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            row = {"shard": shard, "part": part, "doc_ids": doc_ids, "ends": ends.tolist(), "blocks": pack_ids(np.frombuffer(b"".join(ids), "<u4"))}
            schema = pa.schema({"shard": pa.int32(), "part": pa.int32(), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "blocks": pa.binary()})
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for begin, texts in slices(batch["text"], SLICE_CHARS):
                for i, own in enumerate(encoder.encode(texts), begin):
                    doc_ids.append(batch["doc_id"][i].as_py())
                    ids.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= PART_IDS:
                        yield packed()
                        doc_ids, ids, held, part = [], [], 0, part + 1
        if ids:
            yield packed()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) with the file ``tokenizer`` and write the ids to ``folder``, a new one."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_writer(tokenizer, end_id), PART_SCHEMA).write.parquet(folder)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["blocks"])
            starts = [0, *row["ends"]]
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, starts[1:])]
            n = len(sums)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([row["shard"]] * n, pa.int32()),
                    "part": pa.array([row["part"]] * n, pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of ``folder`` back: doc_id, start (ids of all documents before), n_tokens and ids_crc32."""
    parts = spark.read.schema(PART_SCHEMA).parquet(folder)
    sizes = parts.select("shard", "part", F.element_at("ends", -1).alias("ids"))
    # Shards are as many as the tasks that wrote them; only their sums are put in one order.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("shard", "part", F.coalesce(F.sum("ids").over(within), F.lit(0)).alias("part_start")).join(shards, "shard")
    docs = parts.mapInArrow(_read, "shard int, part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    start = F.col("shard_start") + F.col("part_start") + F.col("start")
    return docs.join(places, ["shard", "part"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents of ``folder`` as token files and index them; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written = fresh_work_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), written, path)
    return read_token_index(spark, written)
