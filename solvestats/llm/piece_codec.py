"""SentencePiece models on the tokenizers library: encoding and decoding.

The model file is read once per task and rebuilt as a tokenizers pipeline:
its normaliser, the marker that stands for spaces, its scores (unigram) or
merges in the order of their scores (BPE), and the byte pieces that spell out
characters it lacks.  Batches are encoded on several threads.

If no piece of a BPE model spans the start of a word or a line break, texts are
encoded word by word, and each distinct word is encoded once.  Whatever is
encoded is also encoded by the sentencepiece library itself.  Where the two
differ (two ways to split a word may score alike), its ids count and the
document is marked.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
THREADS = 2
_REMEMBERED_WORDS = 700_000
# Kinds of pieces in a model file.
_NORMAL, _OWN_SYMBOL, _BYTE = 1, 4, 6
_UNIGRAM = 1
# Markers with the word after them; line breaks stand alone.
_WORDS = re.compile(f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")


class PieceCodec:
    """Token ids of texts under a SentencePiece model, and back."""

    def __init__(self, path: str, threads: int = THREADS):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import AddedToken, Tokenizer

        with open(path, "rb") as file:
            stored = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(stored)
        self.spec = model.normalizer_spec
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=stored)
        self.normalizer = _normalizer(self.spec)
        self.words = Tokenizer(_tokenizer_model(model))
        own = [p.piece for p in model.pieces if p.type == _NORMAL]
        symbols = [p.piece for p in model.pieces if p.type == _OWN_SYMBOL]
        self.words.add_tokens([AddedToken(s, normalized=False) for s in symbols])
        self.by_word = not (model.trainer_spec.model_type == _UNIGRAM or symbols
                            or any(MARKER in p.lstrip(MARKER) or "\n" in p for p in own))
        self._lead = len(self.reference.encode("\n"))
        self.pieces = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
                       else p.piece.replace(MARKER, " ").encode() if p.type in (_NORMAL, _OWN_SYMBOL) else b""
                       for p in model.pieces]
        self._known: dict[str, bytes] = {}
        self._differ: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        ours = [e.ids for e in self.words.encode_batch_fast(words, add_special_tokens=False)]
        # A line break in front keeps the reference from adding a marker.
        theirs = self.reference.encode(["\n" + w.replace(MARKER, " ") for w in words], num_threads=1)
        for word, ids, other in zip(words, ours, theirs):
            self._known[word] = np.array(other[self._lead:], "<u4").tobytes()
            if other[self._lead:] != ids:
                self._differ.add(word)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Ids as little-endian 32-bit integers, and whether both libraries
        give them."""
        if not self.by_word:
            ours = [e.ids for e in self.words.encode_batch_fast(
                [self.normalizer.normalize_str(t) if t else "" for t in texts], add_special_tokens=False)]
            theirs = self.reference.encode(texts, num_threads=1)
            return [(np.array(b, "<u4").tobytes(), a == b) for a, b in zip(ours, theirs)]
        known = self._known
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
            self._differ.clear()
        split = [_WORDS.findall(self.normalizer.normalize_str(t)) if t else [] for t in texts]
        new = {w for words in split for w in words if w not in known}
        if new:
            self._learn(list(new))
        return [(b"".join([known[w] for w in words]), not self._differ or self._differ.isdisjoint(words))
                for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of a list of ids; spaces the model adds are taken off."""
        pieces = self.pieces
        text = b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text[1:] if self.spec.add_dummy_prefix and text[:1] == " " else text


def _normalizer(spec):
    from tokenizers import Regex, normalizers

    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    return normalizers.Sequence(steps)


def _tokenizer_model(model):
    from tokenizers import models

    pieces = model.pieces
    unknown = next(i for i, p in enumerate(pieces) if p.type == 2)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == 1:
        return models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    ids = {p.piece: i for i, p in enumerate(pieces)}
    merges = []
    for piece in (p for p in pieces if p.type == _NORMAL):
        halves = [(piece.piece[:k], piece.piece[k:]) for k in range(1, len(piece.piece))]
        merges += [(-piece.score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
    return models.BPE(ids, [(a, b) for *_, a, b in sorted(merges)], unk_token=pieces[unknown].piece,
                      fuse_unk=True, byte_fallback=fallback)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode and decode the whole text of every row of ``docs``.

    Returns ``doc_id``, ``n_pieces``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``decoded_crc32`` (of the decoded text),
    ``lossless`` (decoding gives the text back) and ``parity`` (both
    libraries give the same ids).  A null text is empty and has no pieces.
    ``model`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder named by ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(path)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [t or "" for t in batch["text"].to_pylist()]
                rows = []
                for text, (ids, same) in zip(texts, codec.encode(texts)):
                    decoded = codec.decode(ids)
                    rows.append((len(ids) // 4, zlib.crc32(ids), zlib.crc32(decoded.encode()), decoded == text, same))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "n_pieces", "ids_crc32", "decoded_crc32", "lossless", "parity"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_pieces long, ids_crc32 long, decoded_crc32 long, lossless boolean, parity boolean")
