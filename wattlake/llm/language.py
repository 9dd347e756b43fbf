"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import text_blocks

#: Bytes as the models see them: A-Z in lower case, digits alike, white space alike.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[9:14] = 32


@dataclass
class ContextTrees:
    """One context tree per language, all laid over a shared tree of byte strings.

    Node 0 stands for an unknown string.  ``bits[node]`` is the exact code
    length, per language, of the node's last byte after its other bytes, with
    every escape on the way; ``escape[node]`` is the price of leaving the node
    as a context.
    """

    languages: list[str]
    symbols: np.ndarray
    first: np.ndarray
    child: np.ndarray
    bits: np.ndarray
    escape: np.ndarray
    unknown: np.ndarray
    order: int

    def levels(self, symbols: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """For each length, the node of the bytes that end at each position of its own text."""
        starts = bounds[:-1][bounds[:-1] < len(symbols)]
        found = [self.first[symbols]]
        for _ in range(self.order):
            node = np.zeros(len(symbols), np.int32)
            node[1:] = self.child[found[-1][:-1], symbols[1:]]
            node[starts] = 0
            found.append(node)
        return found

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text of a block."""
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            return total
        found = self.levels(self.symbols[data], bounds)
        node, missing, row = found[-1].copy(), np.flatnonzero(found[-1] == 0), None
        extra = np.zeros((len(bounds) - 1, len(self.languages)))
        for shorter in reversed(found[:-1]):
            row = np.searchsorted(bounds, missing, "right") - 1
            context = np.where(missing > bounds[row], shorter[missing - 1], 0)
            for i in range(len(self.languages)):
                extra[:, i] += np.bincount(row, self.escape[context, i], len(extra))
            node[missing] = shorter[missing]
            missing = missing[shorter[missing] == 0]
        row = np.searchsorted(bounds, missing, "right") - 1
        extra += np.bincount(row, minlength=len(extra))[:, None] * self.unknown
        for i in range(len(self.languages)):
            total[filled, i] = np.add.reduceat(self.bits[:, i][node], bounds[:-1][filled], dtype=np.float64)
        return total + extra


def fit(texts: dict[str, list[bytes]], order: int) -> ContextTrees:
    """Context trees with contexts of up to ``order`` bytes, one per language.

    A byte seen ``n`` times after a context with ``t`` bytes of ``d`` kinds has
    probability n / (t + d); the escape to the next shorter context has
    d / (t + d).  After the empty context all 256 bytes are equally likely.

    Strings are found by their place in the table of children, one language
    after the other, so the driver needs little more than the texts and tables.
    """
    languages = sorted(texts)
    parts = [_FOLD[np.frombuffer(b"\n".join(texts[x]) + b"\n", np.uint8)] for x in languages]
    known = np.flatnonzero(np.any([np.bincount(part, minlength=256) for part in parts], axis=0))
    symbols = np.full(256, len(known), np.int64)
    symbols[known] = np.arange(len(known))
    parts, symbols, width = [symbols[part].astype(np.uint8) for part in parts], symbols[_FOLD], len(known) + 1

    def count(index: list[np.ndarray], n: int) -> np.ndarray:
        return np.stack([np.bincount(x, minlength=n) for x in index], axis=1)

    def places(part: np.ndarray, node: np.ndarray, length: int) -> np.ndarray:
        """Where the table of children has each string that is a byte longer than those of ``node``."""
        return (node[:-1].astype(np.int64) - start) * width + part[length:]

    totals = np.array([len(part) for part in parts])
    seen = count(parts, width - 1)
    kinds = (seen > 0).sum(axis=0)
    unknown = np.log2((totals + kinds) / kinds) + 8
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = [np.zeros((1, len(languages))), np.where(seen > 0, -np.log2(seen / (totals + kinds)), unknown)]
        first = np.append(np.arange(1, width), 0).astype(np.int32)
        escape, children = [np.zeros((1, len(languages)))], [np.zeros((1, width), np.int32)]
        nodes, start, suffix = [first[part] for part in parts], 1, np.zeros(width - 1, np.int64)
        for length in range(1, order + 1):
            size = len(seen)
            table = np.zeros(size * width, np.int32)
            for part, node in zip(parts, nodes):
                table[places(part, node, length)] = 1
            grams = np.flatnonzero(table)
            table[grams] = start + size + np.arange(len(grams))
            nodes = [table[places(part, node, length)] for part, node in zip(parts, nodes)]
            parent, last = grams // width, grams % width
            counts = count([node - (start + size) for node in nodes], len(grams))
            kinds = np.stack([np.bincount(parent, counts[:, i] > 0, size) for i in range(len(languages))], axis=1)
            total = np.stack([np.bincount(parent, counts[:, i], size) for i in range(len(languages))], axis=1)
            leave = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            escape.append(leave)
            children.append(table.reshape(size, width))
            shorter = first[last] if length == 1 else np.concatenate(children)[suffix[parent], last]
            lower = np.concatenate(bits)[shorter]
            bits.append(np.where(counts > 0, -np.log2(counts / (total + kinds)[parent]), leave[parent] + lower))
            start, seen, suffix = start + size, counts, shorter
    bits = np.concatenate(bits).astype(np.float32)
    escapes = np.zeros_like(bits)
    escapes[:start] = np.concatenate(escape)
    return ContextTrees(languages, symbols, first, np.concatenate(children), bits, escapes, unknown, order)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, sample: int = 400, order: int = 3) -> ContextTrees | None:
    """Fit the trees on about ``sample`` labelled documents per language, drawn by a hash of ``doc_id``.

    Held-out documents, NULL languages and empty texts are never read for this.
    None if there is nothing to learn from.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    shares = labelled.groupBy("lang").agg((F.lit(sample) / F.count(F.lit(1))).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    texts: dict[str, list[bytes]] = {}
    for row in labelled.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text.encode())
    return fit(texts, order) if texts else None


def identify(docs: DataFrame, trees: ContextTrees | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(lang_pred, score, bits_per_byte) for every row of ``docs(text, ...)``, behind the columns to ``keep``.

    The language whose tree codes the whole text in the fewest bits wins; ties
    go to the first in alphabetical order.  ``score`` is its probability when
    all languages are equally likely beforehand.  A NULL text and one without a
    letter are ``und`` with score 0, as is everything without trees.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees and vars(trees))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and ContextTrees(**shared.value)
        for batch in batches:
            best, score, rate = np.zeros(len(batch), np.int64), np.zeros(len(batch)), np.zeros(len(batch))
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
            for row, data, bounds in text_blocks(batch.column("text")) if model else ():
                bits = model.code_lengths(data, bounds)
                here = slice(row, row + len(bits))
                best[here] = bits.argmin(axis=1)
                score[here] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                rate[here] = bits.min(axis=1) / np.maximum(np.diff(bounds), 1)
            names = np.array([*(model.languages if model else ()), "und"], object)
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(names[np.where(letters, best, -1)], pa.string()),
                                   pa.array(np.where(letters, score, 0.0)), pa.array(rate)], [*keep, "lang_pred", "score", "bits_per_byte"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    kept = docs.select(*keep)
    kinds = "".join(f"`{c}` {t}, " for c, t in kept.dtypes)
    work = [] if "text" in keep else ["text"]
    return docs.select(*keep, *work, letters).mapInArrow(read, kinds + "lang_pred string, score double, bits_per_byte double")
