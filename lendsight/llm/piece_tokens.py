"""SentencePiece token ids for merge-type (BPE) vocabularies.

A word starts as single characters. An agenda holds the adjacent pairs that form a piece, best
score first and leftmost among equals; the best is merged and its new neighbours join the agenda,
until none is left. Words repeat, so each worker remembers them, up to a limit. New words are
compared with the ``sentencepiece`` library once for each Arrow batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendsight.llm.common import text_key, text_or_empty

#: Words that a worker remembers, some 250 MB; it then starts afresh.
REMEMBERED = 1_000_000

#: A space as vocabularies write it.
SPACE = "▁"

#: Words: spaces, then Latin letters alone or other characters alone. Pieces lie within one word, so words merge separately.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_WORDS = re.compile(f"{SPACE}*(?:[{_LETTERS}]+|[^{_LETTERS}{SPACE}]+)|{SPACE}+")

#: What can be returned for each document.
OUTPUTS = {"ids": "array<int>", "text": "string", "n_tokens": "bigint", "ids_sha256": "string", "text_sha256": "string"}


class PieceEncoder(dict):
    """Token ids of words, worked out when first asked for."""

    def __init__(self, model: bytes) -> None:
        self.library = lib = SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in ids]
        self.pieces = {lib.id_to_piece(i): (-lib.get_score(i), i) for i in ids if not special[i]}
        if any("\n" in p or len(_WORDS.findall(p)) > 1 for p in self.pieces):
            raise ValueError("The vocabulary has pieces that span several words")
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(lib.is_byte(i) for i in ids) else None
        self.names = [str(i) for i in ids]
        self.new: list[str] = []

    def merge(self, word: str) -> list[int]:
        """Merge the characters of a word into pieces; characters without one become their UTF-8 bytes."""
        pieces, parts = self.pieces, list(word)
        if word in pieces and len(word) < 3:
            return [pieces[word][1]]
        n = len(parts)
        after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []
        for i in range(n - 1):
            both = parts[i] + parts[i + 1]
            if both in pieces:
                agenda.append((pieces[both][0], i, i + 1, both))
        heapify(agenda)
        while agenda:
            _, left, right, both = heappop(agenda)
            if after[left] != right or not parts[left] or parts[left] + parts[right] != both:
                continue  # one of the two has been merged since
            parts[left], parts[right] = both, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                new = both + parts[end]
                if new in pieces:
                    heappush(agenda, (pieces[new][0], left, end, new))
            start = before[left]
            if start >= 0:
                new = parts[start] + both
                if new in pieces:
                    heappush(agenda, (pieces[new][0], start, left, new))
        ids: list[int] = []
        for part in filter(None, parts):
            if part in pieces:
                ids.append(pieces[part][1])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
            else:
                ids.append(self.library.unk_id())
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = ids = tuple(self.merge(word))
        self.new.append(word)
        return ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, as the library gives them; where the two differ on a word, the library is right."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [_WORDS.findall(self.library.normalize(t)) for t in texts]
        ids = [list(chain.from_iterable(map(self.__getitem__, w))) for w in words]
        wrong = False
        if self.new:
            skip = len(self.library.encode("\n"))  # a line break keeps a word from being taken for the start of a text
            for word, given in zip(self.new, self.library.encode(["\n" + w for w in self.new], num_threads=1)):
                if self[word] != (right := tuple(given[skip:])):
                    self[word], wrong = right, True
            self.new = []
        return [list(chain.from_iterable(map(self.__getitem__, w))) for w in words] if wrong else ids


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, outputs: tuple[str, ...] = ("ids", "text"), id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` and the chosen ``OUTPUTS`` for each row.

    ``model`` is the content of a vocabulary file. ``ids`` has no begin or end id; ``text`` is
    what the library decodes from the ids. ``ids_sha256`` covers the ids in decimal, joined by
    commas, and ``text_sha256`` the decoded text. A null text counts as empty and has no tokens.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_key(f"`{text_col}`").alias("text_key"),
                       text_or_empty(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)

        def make(name: str, ids: list[int], text: str | None) -> object:
            if name == "ids_sha256":
                return hashlib.sha256(",".join(map(enc.names.__getitem__, ids)).encode()).hexdigest()
            if name == "text_sha256":
                return hashlib.sha256(text.encode()).hexdigest()
            return {"ids": ids, "text": text, "n_tokens": len(ids)}[name]

        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                b = whole.slice(at, 256)
                made = [[] for _ in outputs]
                for ids in enc.encode(b.column("text").to_pylist()):
                    text = enc.library.decode(ids) if {"text", "text_sha256"} & {*outputs} else None
                    for column, name in zip(made, outputs):
                        column.append(make(name, ids, text))
                types = [pa.list_(pa.int32()) if o == "ids" else pa.int64() if o == "n_tokens" else pa.string() for o in outputs]
                yield pa.RecordBatch.from_arrays([b.column("id"), b.column("text_key"), *map(pa.array, made, types)], ["id", "text_key", *outputs])

    kinds = ", ".join(f"{o} {OUTPUTS[o]}" for o in outputs)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_key bigint, {kinds}")
