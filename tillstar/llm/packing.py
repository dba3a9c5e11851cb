"""Documents as token sequences of a fixed length, by harmonic packing.

A piece that fills at least one k-th of a sequence belongs to class k, and a sequence of
class k takes exactly k pieces. Since each class is filled by count alone, every worker
packs its own partition without looking at the others. Documents may be cut: first into
whole sequences, then, where a remainder would leave a gap, at the size of its class.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK = "<|endoftext|>"
# Unicode white space. The last blank before other text belongs to what follows.
BLANK = r"[^\S\x1c-\x1f]"
LONG_BLANKS = re.compile(rf"(?<!{BLANK}){BLANK}{{10000,}}(?={BLANK}|{re.escape(END_MARK)}|\Z)")
FIELDS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


class Encoder:
    """The byte-level BPE of a rank file (``base64-token rank`` lines); the end mark has the id after the last rank.

    A very long run of blanks overflows the splitting pattern's stack, so it is encoded on its own, as the
    single piece that the pattern makes of it.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.text = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            parts += [self.text.encode_to_numpy(text[at : run.start()], allowed_special="all"), self.blanks.encode_to_numpy(run[0])]
            at = run.end()
        return np.concatenate([*parts, self.text.encode_to_numpy(text[at:], allowed_special="all")])


def cut(tokens: int, capacity: int, gap: int) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` ids.

    A remainder stays whole if as many like it as fit leave at most ``gap`` ids free;
    otherwise its class size is cut off and the rest is treated in the same way.
    """
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        size = rest if capacity % rest <= gap else capacity // -(-capacity // rest)
        pieces.append(size)
        rest -= size
    return pieces


class HarmonicPacker:
    """Fills the classes of one partition; completed sequences leave at once."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1
        return rows

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> list[tuple]:
        """Put one piece in its class; the rows of the sequence that it completes, if any."""
        count = self.capacity // (len(ids) // 4)
        waiting = self.open.setdefault(count, [])
        waiting.append((doc_id, start, ids, total))
        return self._close(self.open.pop(count)) if len(waiting) == count else []

    def finish(self) -> list[tuple]:
        """Pack what no class could complete: filled in order, and the last ids of the
        partition in sequences of a power of two, which need no padding."""
        left = [p for count in sorted(self.open) for p in self.open[count]]
        self.open = {}
        tokens = sum(len(p[2]) // 4 for p in left)
        rows, bin_, room = [], [], 0
        for doc_id, start, ids, total in left:
            while ids:
                if room == 0:
                    room = self.capacity if tokens >= self.capacity else 1 << (tokens.bit_length() - 1)
                    tokens -= room
                piece = ids[: 4 * room]
                bin_.append((doc_id, start, piece, total))
                room -= len(piece) // 4
                start += len(piece) // 4
                ids = ids[len(piece) :]
                if room == 0:
                    rows += self._close(bin_)
                    bin_ = []
        return rows


def pack_documents(docs: DataFrame, ranks_file: str, end_id: int = 1, capacity: int = 2048, gap: int = 64) -> DataFrame:
    """Tokenise every row of ``docs(doc_id, text)`` and pack the ids into sequences.

    Each document's ids are followed by ``end_id``. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. A null text is
    empty and gives the single id ``end_id``; the text of the end mark is its one id; rows with a null or repeated ``doc_id`` are
    packed as rows of their own; other columns are ignored. ``ranks_file`` must be readable
    on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4").tobytes()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], FIELDS)

        ready: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                tokens = encoder.ids(text.as_py() or "").astype("<u4").tobytes() + end
                total, start = len(tokens) // 4, 0
                for length in cut(total, capacity, gap):
                    ready += packer.add(doc_id.as_py(), start, tokens[4 * start : 4 * (start + length)], total)
                    start += length
                if len(ready) >= 1000:
                    yield rows(ready)
                    ready = []
        ready += packer.finish()
        if ready:
            yield rows(ready)

    kind = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)
