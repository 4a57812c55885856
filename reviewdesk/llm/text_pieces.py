"""SentencePiece ids of documents, and their texts from ids.

Ordinary documents are encoded where they are.  A giant one would keep a single task busy, so texts over
``CHUNK`` characters are cut into chunks that are spread over all tasks.  A chunk doesn't know
which piece lies across its beginning, so it first returns a small matrix of what follows from each
possible one; the matrices of a document are multiplied in max-plus algebra, which fixes the
pieces at all cuts, and then each chunk writes its own ids (``piece_model``).  The ids are
exactly those that the model gives for the whole text.

Defined cases: a missing or empty text has no ids and decodes to an empty one; equal giant texts are encoded
once; rows that repeat each get their ids.  The character U+2581, by which the model writes
spaces, decodes to a space.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import slices, table, whole_text
from reviewdesk.llm.piece_model import SPACE, PieceModel, states_at_cuts

CHUNK = 1 << 16


@lru_cache(maxsize=2)
def shared_model(path: str) -> PieceModel:
    """One model for all tasks of a worker process."""
    return PieceModel(path)


def _listed(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _encoder(path: str) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch["text"]):
                ids = _listed(shared_model(path).encode(texts))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, len(texts)), ids], ["doc_id", "ids"])

    return encode


def _cutter(path: str, chunk: int) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = shared_model(path).longest
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = SPACE + text.as_py().replace(" ", SPACE)
                for k, at in enumerate(range(0, len(text), chunk)):
                    first, end = max(0, at - around), min(at + chunk, len(text))
                    row = {"key": key, "k": k, "part": text[first : end + around], "begin": at - first, "end": end - first}
                    yield pa.RecordBatch.from_pylist([row], pa.schema({"key": pa.binary(), "k": pa.int32(), "part": pa.string(), "begin": pa.int32(), "end": pa.int32()}))

    return cut


def _matrices(path: str) -> Callable:
    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [shared_model(path).matrix(*row) for row in rows[["part", "begin", "end"]].itertuples(index=False)]
            yield rows[["key", "k"]].assign(width=[m.shape[1] for m in found], cells=[(m == 0).tobytes() for m in found])

    return build


def _states(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("k")
    possible = [np.frombuffer(cells, bool).reshape(-1, width) for cells, width in zip(rows["cells"], rows["width"])]
    states = states_at_cuts([np.where(m, 0.0, -np.inf) for m in possible])
    return rows[["key", "k"]].assign(enter=states[:-1], leave=states[1:])


def _paths(path: str) -> Callable:
    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("part", "begin", "end", "enter", "leave")))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["k"], _listed([shared_model(path).path(*row) for row in rows])], ["key", "k", "ids"])

    return follow


def encode_giants(texts: DataFrame, model: str, chunk: int = CHUNK) -> DataFrame:
    """(key, ids) of the distinct ``texts`` (key, text), each encoded in chunks by many tasks."""
    cut = texts.dropDuplicates(["key"]).mapInArrow(_cutter(model, chunk), "key binary, k int, part string, begin int, end int")
    chunks = materialize(cut, "text-chunks").repartition("key", "k")
    matrices = chunks.mapInPandas(_matrices(model), "key binary, k int, width int, cells binary")
    states = matrices.groupBy("key").applyInPandas(_states, "key binary, k int, enter int, leave int")
    placed = chunks.join(materialize(states, "text-states"), ["key", "k"])
    ids = placed.mapInArrow(_paths(model), "key binary, k int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("k", "ids")))
    return ids.groupBy("key").agg(F.flatten(F.transform(in_order, lambda part: part["ids"])).alias("ids"))


def encode_texts(docs: DataFrame, model: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, ids) of ``docs`` by the SentencePiece BPE file ``model``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    giant = F.length("text") > chunk
    ordinary = texts.filter(~giant).mapInArrow(_encoder(model), "doc_id long, ids array<int>")
    giants = texts.filter(giant).withColumn("key", F.unhex(F.sha2("text", 256)))
    return ordinary.unionByName(giants.select("doc_id", "key").join(encode_giants(giants.select("key", "text"), model, chunk), "key").drop("key"))


def _decoder(path: str) -> Callable:
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = shared_model(path).library.decode(some["ids"].to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids)."""
    return encoded.mapInArrow(_decoder(model), "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents of ``folder`` as ids, and their texts decoded from these; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    return pieces_and_texts(table(spark, folder, "documents"), tokenizers)


def pieces_and_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them for each of ``docs``."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
