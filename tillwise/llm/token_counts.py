"""Token counts by byte-pair merging, without producing token ids.

A text's count is its number of starting symbols minus the number of merges.
Symbols are the characters of the normalised text; a character outside the
vocabulary stands for its UTF-8 bytes. A heap yields the adjacent pair whose
merged piece ranks first (leftmost on ties), and a linked list over the
symbols keeps neighbours at hand.

Pieces hold the word mark only at their front, so merges never cross from one
word to the next: each distinct word is merged once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.session import ship_package

from .texts import slices

MARK = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Words remembered per Python worker; the memory starts afresh when it is full.
REMEMBERED_WORDS = 1_000_000


#: Characters of every kind that a normaliser may change, to learn whether this one changes any.
_ALL_KINDS = "  " + "".join(map(chr, range(1, 0x3400))) + "  "


def _marked(text: str) -> str:
    return MARK + text.replace(" ", MARK)


class PieceCounter(dict):
    """Maps a word of normalised text to its number of tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.processor.get_piece_size())
        skipped = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte, self.processor.is_unused)
        self.order = {self.processor.id_to_piece(i): -self.processor.get_score(i) for i in pieces if not any(f(i) for f in skipped)}
        # Where no piece joins a Latin letter with anything else, words end beside it too.
        mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]|\n|{MARK}")
        apart = not any(mixed.search(piece.lstrip(MARK)) for piece in self.order)
        self.words = re.compile(f"{MARK}*(?:[{LATIN}]+|[^{LATIN}{MARK}\n]+)|{MARK}+|\n" if apart else "(?s).+")
        self.plain = self.processor.normalize(_ALL_KINDS) == _marked(_ALL_KINDS)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.merged_length(word)
        return count

    def merged_length(self, word: str) -> int:
        """Symbols left after all merges."""
        order, symbols = self.order, list(word)
        end = len(symbols)
        count = sum(1 if c in order else len(c.encode()) for c in symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(order[pair], i, pair) for i in range(end - 1) if (pair := symbols[i] + symbols[i + 1]) in order]
        heapify(heap)
        while heap:
            _, i, piece = heappop(heap)
            j = following[i]
            if not symbols[i] or j == end or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            count -= 1
            k = following[i] = following[j]
            if k != end:
                previous[k] = i
                if (pair := piece + symbols[k]) in order:
                    heappush(heap, (order[pair], i, pair))
            h = previous[i]
            if h >= 0 and (pair := symbols[h] + piece) in order:
                heappush(heap, (order[pair], h, pair))
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words.findall(_marked(text) if self.plain else self.processor.normalize(text))))


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text under a piece vocabulary.

    Returns ``id, n_bytes, n_tokens, over_limit`` with one row per input row,
    repeated rows included. A null or empty text has 0 bytes and 0 tokens; a
    null id stays null. Other columns of ``docs`` are ignored. The vocabulary
    file is read where this is called and travels with the tasks.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(key := hash(model.value)) or _counters.setdefault(key, PieceCounter(model.value))
        for part in slices(batches, "text"):
            texts = [x or "" for x in part["text"].to_pylist()]
            tokens = [counter.count(x) for x in texts]
            sizes = [len(x.encode()) for x in texts]
            yield pa.record_batch([part["id"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
