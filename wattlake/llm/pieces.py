"""A SentencePiece vocabulary and the segmentation of sorted words that share prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

from wattlake.llm.words import span_hashes, text_blocks

MARK = "▁"
#: Texts whose distinct words are held at once.
BATCH_ROWS = 2048
#: Pairs of pieces remembered at once, at about 250 bytes each; beyond, they are found anew.
MOST_PAIRS = 1 << 18
#: Sets the first word of a text apart from the same letters elsewhere.
_FIRST = np.uint64(0x5851F42D4C957F2D)
#: Model and piece types of the file format.
_UNIGRAM, _NORMAL, _OWN, _BYTE, _UNKNOWN = 1, 1, 4, 6, 2


class Pieces:
    """Pieces, scores and the rule by which a model file splits words.

    A unigram model takes the pieces with the largest sum of scores.  A BPE
    model joins the best-scored neighbours again and again; its split of a
    prefix is known from shorter prefixes too, because exactly one last piece
    goes with the piece before it.  So both are found by one forward pass over
    the letters, and words with a common prefix share that part of the pass.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.unigram = proto.trainer_spec.model_type == _UNIGRAM
        whole = [(i, p.piece.replace(MARK, " "), p.score) for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _OWN)]
        self.ids = {piece: i for i, piece, _ in whole}
        self.scores = {piece: score for _, piece, score in whole}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.begun = {piece[:n]: False for piece in self.ids for n in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.poorest = min(self.scores.values(), default=0.0) - 10
        self.spelled = [b""] * len(proto.pieces)
        self.spelled[self.unknown] = " ⁇ ".encode()
        for piece, i in self.ids.items():
            self.spelled[i] = piece.encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.pairs: dict[tuple[str, str], bool] = {}

    def join(self, text: str) -> list[str]:
        """BPE by its definition: join the neighbours with the best score, the first of equals, until none fit."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def goes_with(self, before: str, piece: str) -> bool:
        """Whether BPE leaves these two pieces as they are when they stand side by side."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[before, piece] = self.join(before + piece) == ([before, piece] if before else [piece])
        return known

    def spell(self, piece: str) -> list[int]:
        """The ids of a piece; an unknown letter is spelled in bytes."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]

    def forward(self, words: Iterable[str]) -> Iterator[tuple[list[int], list[str], int, int]]:
        """(starts, lasts, same, length) of each word: its last piece ``lasts[length]`` begins at ``starts[length]``, and so on back.

        ``words`` come sorted, as a depth-first walk through their trie: what
        was found for the ``same`` letters shared with the previous word is
        kept.  ``open_at`` has the places from which a piece may still go on.
        """
        starts, lasts, scores, open_at, previous = [0], [""], [0.0], [[]], ""
        begun, pairs, unigram = self.begun, self.pairs, self.unigram
        for word in words:
            same = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                same += 1
            del starts[same + 1:], lasts[same + 1:], scores[same + 1:], open_at[same + 1:]
            for end in range(same + 1, len(word) + 1):
                still, found, score = [], end - 1, None
                for start in (*open_at[-1], end - 1):
                    piece = word[start:end]
                    whole = begun.get(piece)
                    if whole is None:
                        continue
                    still.append(start)
                    if not whole:
                        continue
                    if unigram:
                        total = scores[start] + self.scores[piece]
                        if score is None or total > score:
                            found, score = start, total
                    elif score is None:
                        fits = pairs.get((lasts[start], piece))
                        if self.goes_with(lasts[start], piece) if fits is None else fits:
                            found, score = start, 0.0
                starts.append(found)
                lasts.append(word[found:end])
                scores.append(scores[end - 1] + self.poorest if score is None else score)
                open_at.append(still)
            previous = word
            yield starts, lasts, same, len(word)

    def split(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each of the sorted ``words``."""
        for starts, lasts, _, end in self.forward(words):
            parts = []
            while end:
                parts.append(lasts[end])
                end = starts[end]
            yield [i for part in reversed(parts) for i in self.spell(part)]


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``."""
    for batch in batches:
        for i in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(i, BATCH_ROWS)


def distinct_words(column: pa.Array) -> tuple[list[str], np.ndarray, list[tuple[int, np.ndarray]]]:
    """(words, which, blocks) of a text column: distinct marked words in order, and each text as words.

    A marked word is a run of blanks and what follows up to the next blank; a
    text starts with one blank more.  ``which`` has an index into ``words`` for
    every word of the column, ``blocks`` the first row and the bounds of its
    texts' words, block by block.
    """
    parts, blocks, at = [], [], 0
    found: dict[int, bytes] = {}
    for row, data, bounds in text_blocks(column):
        start = data == 32
        start[1:] &= data[:-1] != 32
        heads = bounds[:-1][np.diff(bounds) > 0]
        start[heads] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts, len(data))[1:]
        names = span_hashes(data, starts, ends)
        firsts = np.searchsorted(starts, heads)
        names[firsts] ^= _FIRST
        whole, (new, spots, which) = data.tobytes(), np.unique(names, return_index=True, return_inverse=True)
        head = np.zeros(len(starts), bool)
        head[firsts] = True
        for name, a, b, top in zip(new.tolist(), starts[spots].tolist(), ends[spots].tolist(), head[spots].tolist()):
            if name not in found:
                found[name] = b" " + whole[a:b] if top else whole[a:b]
        parts.append((new, which.astype(np.int32)))
        blocks.append((row, at + np.searchsorted(starts, bounds)))
        at += len(starts)
    words = [(word.decode().replace(MARK, " "), name) for name, word in found.items()]
    found.clear()
    words.sort()
    names = np.array([name for _, name in words], np.uint64)
    by_name = np.argsort(names).astype(np.int32)
    names = names[by_name]
    places = [by_name[np.searchsorted(names, new)][which] for new, which in parts]
    return [word for word, _ in words], np.concatenate([np.zeros(0, np.int32), *places]), blocks
