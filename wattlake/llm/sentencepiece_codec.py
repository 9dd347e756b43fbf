"""SentencePiece encoding and decoding of whole text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.llm.pieces import Pieces, distinct_words, small_batches

#: Rows decoded at once.
DECODE_ROWS = 500


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _types(df: DataFrame) -> str:
    return "".join(f"`{c}` {t}, " for c, t in df.dtypes)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, in place of ``text``.

    ``model`` is a SentencePiece model file's content that leaves text as it is
    (no normalisation).  The ids are those of its own encoder, without begin
    and end marks.  Each batch's distinct words are sorted and split in one
    walk.  NULL and empty texts have no ids; other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})
    rest = docs.drop("text", "ids")
    names = rest.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value["model"])
        pieces.pairs = shared.value.setdefault("pairs", pieces.pairs)  # the worker's next tasks go on with them
        for batch in small_batches(batches):
            words, which, blocks = distinct_words(batch.column("text"))
            lengths, flat = np.zeros(len(words), np.int64), []
            for i, ids in enumerate(pieces.split(words)):
                lengths[i] = len(ids)
                flat += ids
            flat, starts = np.array(flat, np.int32), np.cumsum(lengths) - lengths
            for row, bounds in blocks:
                here = which[bounds[0]:bounds[-1]]
                ends = np.concatenate([[0], np.cumsum(lengths[here])])[bounds - bounds[0]]
                ids = pa.ListArray.from_arrays(ends.astype(np.int32), _gather(flat, starts[here], lengths[here]))
                rows = batch.slice(row, len(bounds) - 1)
                yield pa.record_batch([*(rows.column(c) for c in names), ids], [*names, "ids"])

    return docs.select(*names, "text").mapInArrow(read, _types(rest) + "ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, the text that ``ids`` spell, in place of ``ids``; no ids give an empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rest = encoded.drop("text", "ids")
    names = rest.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = Pieces(shared.value).spelled
        lengths, flat = np.array([len(s) for s in spelled]), np.frombuffer(b"".join(spelled), np.uint8)
        starts = np.cumsum(lengths) - lengths
        for batch in (b.slice(i, DECODE_ROWS) for b in batches for i in range(0, len(b), DECODE_ROWS)):
            ids = batch.column("ids")
            values = ids.flatten().to_numpy()
            sizes = np.array([0 if n is None else n for n in ids.value_lengths().to_pylist()])
            ends = np.concatenate([[0], np.cumsum(lengths[values])])[np.cumsum([0, *sizes])]
            data = _gather(flat, starts[values], lengths[values]).tobytes()
            texts = pa.array([data[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in names), texts], [*names, "text"])

    return encoded.select(*names, "ids").mapInArrow(read, _types(rest) + "text string")
