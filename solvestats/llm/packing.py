"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised once; a document longer than a sequence is cut into
full sequences and one shorter first piece.  The pieces are dealt into
partitions of bounded size and each partition is packed best-fit decreasing:
the longest pieces first, each into the fullest sequence that still holds it.

Dual-feasible functions give a lower bound on the sequences a partition needs
whatever the packing.  A partition that meets its bound is certified optimal.
The others (those with gaps) give up the sequences that have room left; the
pieces in them are pooled, dealt anew across partitions and packed again, and
the new packing is kept if it uses fewer sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.session import cut_lineage

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
PARTITION_PIECES = 100_000
EXCHANGES = 3
# Words whose ids a task remembers before it starts afresh.
_REMEMBERED_WORDS = 1_000_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Known(dict):
    """Ids of the words met so far; a new word is encoded when looked up."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self._encode(word), "<u4").tobytes()
        return ids


class ByteLevelEncoder:
    """Token ids of whole texts under a byte-level BPE vocabulary file.

    Gives the ids that the tokenizers library gives for the file.  Tokens
    never span the start of a run of white space, so a text is split there
    and each distinct word is encoded once per task.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = [t["content"] for t in stored["added_tokens"]]
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in stored["model"]["vocab"].items() if token not in special}
        self._whole = Tokenizer.from_file(path)
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        encode = tiktoken.Encoding("words", pat_str=self.SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known = _Known(encode)

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self._special.search(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, _WORDS.findall(text)))


_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


def pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the end id included.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids_crc32``.  Only longer documents are cut;
    their first piece takes the remainder.  A null text is empty and gives
    one piece with the end id alone.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = ByteLevelEncoder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + last
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs at least.

    The best bound over two families of dual-feasible functions: pieces above
    ``capacity - e`` count as full while those below ``e`` count as nothing;
    and pieces count by how many of size ``e`` they leave room for.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(lengths.sum()) // capacity)
    for e in range(1, capacity // 2 + 1):
        held = np.where(size > capacity - e, capacity, np.where(size < e, 0, size))
        room = capacity // e
        share = np.where(2 * size > capacity, room - (capacity - size) // e, (size >= e).astype(int))
        best = max(best, -(-int(count @ held) // capacity), -(-int(count @ share) // room))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the tokens in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r: some sequence has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            own = with_room[left].pop()
            if not with_room[left]:
                free ^= 1 << left
        else:
            left, own = capacity, len(room)
            room.append(0)
        sequence[i], offset[i] = own, capacity - left
        left -= size
        room[own] = left
        if left:
            with_room[left].append(own)
            free |= 1 << left
    return sequence, offset, capacity - np.array(room, np.int64)


_PACKED = "sequence_id long, offset long, filled long, certified boolean"


def _pack_once(pieces: DataFrame, capacity: int, exchange: int, per_partition: int) -> DataFrame:
    names = pieces.columns
    partitions = max(1, -(-pieces.count() // per_partition))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(n, "ascending") for n in names])
        lengths = table["length"].to_numpy()
        sequence, offset, filled = best_fit_decreasing(lengths, capacity)
        first = (exchange << 60) + (table["part"][0].as_py() << 28)
        made = [sequence + first, offset, filled[sequence],
                np.full(len(lengths), len(filled) == lower_bound(lengths, capacity))]
        for name, column in zip(["sequence_id", "offset", "filled", "certified"], made):
            table = table.append_column(name, pa.array(column))
        return table.drop_columns(["part"])

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(exchange), *names), F.lit(partitions)))
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return cut_lineage(dealt.groupBy("part").applyInArrow(pack, f"{schema}, {_PACKED}"), "packed_pieces")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in as few
    sequences of ``capacity`` tokens as can be found.

    ``certified`` tells whether the piece was last packed in a partition that
    met its lower bound.  Piece lengths lie between 1 and ``capacity``.
    """
    names = pieces.columns
    packed = _pack_once(pieces, capacity, 0, per_partition)
    for exchange in range(1, EXCHANGES + 1):
        loose = (F.col("filled") < capacity) & ~F.col("certified")
        pool = packed.filter(loose)
        before, sources = pool.agg(F.count_distinct("sequence_id"),
                                   F.count_distinct(F.shiftright("sequence_id", 28))).first()
        if sources < 2:
            break
        again = _pack_once(pool.select(names), capacity, exchange, per_partition)
        if again.select("sequence_id").distinct().count() >= before:
            break
        packed = packed.filter(~loose).unionByName(again)
    return packed.drop("filled")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece (see ``pieces``, ``pack``).

    ``tokenizer`` is the path of a byte-level BPE file, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_lineage(pieces(docs, path), "token_pieces"))
