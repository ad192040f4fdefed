"""Packing tokenised documents into fixed windows by the sum-of-squares rule.

Documents are placed as they come.  ``open[level]`` counts the windows filled up to
each level; a document goes to the level that leaves the sum of squared counts
smallest, which keeps many different gaps open and the number of open windows small.
Documents longer than a window fill whole windows first; only their rest is placed.

Each task packs the rows of its own partition, so nothing is shuffled.  The windows
still open at its end are joined and cut anew, which leaves one padded window a task.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import arrow_schema, as_bytes, table

WINDOW = 2048
END_ID = 1
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Words, and as many word parts, whose ids a Python worker remembers.
REMEMBERED = 500_000
#: Words of ASCII and Latin-1 characters, and the parts that the vocabulary tokenises apart once they are lower-cased.
LATIN = re.compile(r"[!-~¡-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, word by word.

    The vocabulary splits at white space before anything else, so a text's ids are
    those of its words in turn, and each distinct word is tokenised once.  Words in Latin
    letters are made of parts that many words share, so only new parts go through the vocabulary.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        words, known = text.split(), self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            new = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known = self.known = _older_half(known)
            new = [w for w in dict.fromkeys(words) if w not in known]
        for word in new:
            known[word] = self._word(word)
        return b"".join([known[w] for w in words])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        # Special tokens, which start like this, are looked up before a word is split.
        if not LATIN.fullmatch(text) or "<|" in text:
            return self._plain(text)
        found, parts = [], self.parts
        for part in PARTS.findall(text.lower()):
            ids = parts.get(part)
            if ids is None:
                if len(parts) >= REMEMBERED:
                    parts = self.parts = _older_half(parts)
                ids = _packed([t.id for t in self.model.tokenize(part)]) if part.isascii() else self._plain(part)
                parts[part] = ids
            found.append(ids)
        return found[0] if len(found) == 1 else b"".join(found)

    def _plain(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _older_half(known: dict) -> dict:
    """The half that was met first, which holds nearly all frequent words."""
    return dict(islice(known.items(), len(known) // 2))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer that all tasks of a Python worker share."""
    return WordTokenizer(path)


class Packer:
    """Places pieces online; ``done`` collects the pieces of finished windows."""

    def __init__(self, first_id: int, window: int = WINDOW):
        self.window, self.next_id = window, first_id
        self.count = np.zeros(window + 1, np.int64)
        self.at_level: list[list[list]] = [[] for _ in range(window + 1)]
        self.done: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, step = len(ids) // 4, self.window * 4
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self.close([(doc, at // 4, ids[at : at + step], total)])
        if whole < len(ids):
            self.place((doc, whole // 4, ids[whole:], total))

    def place(self, piece: tuple) -> None:
        size, count = len(piece[2]) // 4, self.count
        # Change of the sum of squares, halved, for each level that has a window and room.
        after = count[size:].copy()
        after[-1] = -1  # a full window is no longer open
        change = np.where(count[: self.window + 1 - size] > 0, after - count[: self.window + 1 - size] + 1, self.window**3)
        level = int(np.argmin(change))
        if change[level] <= count[size]:
            pieces = self.at_level[level].pop()
            count[level] -= 1
        else:
            level, pieces = 0, []
        pieces.append(piece)
        if level + size == self.window:
            self.close(pieces)
        else:
            self.at_level[level + size].append(pieces)
            count[level + size] += 1

    def finish(self) -> None:
        """Joins the windows that are still open, fullest first, and cuts the row anew."""
        held, room = [], self.window
        for pieces in (p for level in reversed(self.at_level) for p in level):
            for doc, start, ids, total in pieces:
                while ids:
                    head, ids = ids[: room * 4], ids[room * 4 :]
                    held.append((doc, start, head, total))
                    start += len(head) // 4
                    room -= len(head) // 4
                    if not room:
                        self.close(held)
                        held, room = [], self.window
        if held:
            self.close(held)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece: its document, place in it, length, checksum, window and place there.

    ``tokenizer`` is the path of a vocabulary file that splits at white space, readable
    on every executor.  A null or empty text is the end id alone.  A repeated row is
    packed again, as a document of its own.  No rows give no pieces.
    """
    out = arrow_schema(SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_tokenizer(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, words.ids(as_bytes(text)) + end)
                if len(packer.done) >= 4096:
                    yield _rows(packer, out)
        packer.finish()
        yield _rows(packer, out)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, SCHEMA)


def _rows(packer: Packer, out: pa.Schema) -> pa.RecordBatch:
    rows, packer.done = packer.done, []
    columns = list(zip(*rows)) or [[]] * len(out)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack(table(spark, folder, "documents"), default_tokenizer())
