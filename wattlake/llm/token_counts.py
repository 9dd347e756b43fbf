"""Counting tokens per document without writing them out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.pieces import Pieces, distinct_words, small_batches


def word_counts(pieces: Pieces, words: list[str]) -> np.ndarray:
    """Tokens of each of the sorted ``words``.

    Words share the nodes of a trie; the tokens up to a node are counted once,
    from the node where its last piece begins, and read off where words end.
    """
    upto, out = [0], np.zeros(len(words), np.int64)
    for n, (starts, lasts, same, length) in enumerate(pieces.forward(words)):
        del upto[same + 1:]
        for end in range(same + 1, length + 1):
            upto.append(upto[starts[end]] + (1 if lasts[end] in pieces.ids else len(pieces.spell(lasts[end]))))
        out[n] = upto[length]
    return out


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, n_words) for every row of ``docs(doc_id, text)``, whole texts.

    ``model`` is a SentencePiece model file's content; the counts are those of
    its own encoder, without begin and end marks.  ``n_words`` counts runs of
    blanks with what follows them.  NULL and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value["model"])
        pieces.pairs = shared.value.setdefault("pairs", pieces.pairs)  # the worker's next tasks go on with them
        for batch in small_batches(batches):
            words, which, blocks = distinct_words(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(word_counts(pieces, words)[which])]) if words else np.zeros(1, np.int64)
            bounds = [b for _, b in blocks]
            tokens = np.concatenate([np.diff(sums[b]) for b in bounds]) if bounds else np.zeros(0, np.int64)
            lengths = np.concatenate([np.diff(b) for b in bounds]) if bounds else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column("doc_id"), tokens, lengths], ["doc_id", "n_tokens", "n_words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, n_tokens long, n_words long")
