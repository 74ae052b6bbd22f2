"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents become pieces of at most `capacity` tokens. The number of pieces per length
is all that planning needs: best-fit decreasing runs over those counts (at most
`capacity` of them), whatever the number of documents. The plan says which ranks of
each length go to which sequences; pieces are ranked within their length and take the
planned places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.llm.tables import map_batches, running_total, texts_of
from clickworks.runtime import materialize

CAPACITY = 4096
END_ID = 1
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"

#: What the word vocabulary's tokenizer splits a lower-case text into before merging.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_WORDS_KEPT = 1_200_000
#: The characters that stand for bytes in the vocabulary: printable ones for themselves, the others from 256 on. Spaces stay.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _PRINTABLE)) if b != 32}
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, by a tokenizer that treats each white-space-separated word alone.

    Words repeat, so their ids are kept as bytes (four per id). Each different word of the given
    texts is looked up once, and its ids are copied to all its places. New words are encoded many
    at a time; their ids are told apart by the marks at the ends of units.
    Words are kept for the next tasks of the same Python worker, up to a fixed number.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        #: The same merges without the steps that change nothing in normalized lower-case words.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.encode() for token in vocabulary if token.startswith("<|")]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        lines = pa.array([text.encode("utf-8", "replace") for text in texts], pa.large_string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(lines))
        coded = words.flatten().dictionary_encode()
        known, found = self.known, coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = list(map(known.get, found))
        new = [word for word, data in zip(found, ids) if data is None]
        if len(known) + len(new) > _WORDS_KEPT:
            known.clear()
        known[b""] = b""  # found where white space begins or ends a text
        self._learn(new)
        ids = [known[word] if data is None else data for word, data in zip(found, ids)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, places = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        counts = sizes[places]
        stops = np.cumsum(counts)
        at = np.arange(counts.sum()) + np.repeat(starts[places] - stops + counts, counts)
        data = np.frombuffer(b"".join(ids), "<u4")[at].tobytes()
        ends = (4 * np.append(0, stops)[words.offsets.to_numpy()]).tolist()
        return [data[start:stop] for start, stop in zip(ends, ends[1:])]

    def _learn(self, new: list[bytes]) -> None:
        """Adds new words. A mark after a last letter is a unit of its own, so `word` serves `word.` as well."""
        known, marked, units, letters, alone = self.known, {}, {}, {}, set()
        for word in new:
            core = word
            if not word.isalpha():
                core = word.rstrip(b".,;:!?")
                if core != word and (core[-1:].isalpha() or normalize("NFC", core.decode())[-1:].lower()[-1:].isalpha()):
                    marked[word] = core
                else:
                    core = word
                if core in known or not core:
                    continue
            if core.isalpha():
                letters[core] = core.decode()
            elif core.isascii():
                if any(s in core for s in self.special):
                    alone.add(core)
                else:
                    units[core] = len(_UNITS.findall(core.decode()))
            else:
                text = normalize("NFC", core.decode())
                if text.lower().isalpha() and "\u03a3" not in text:  # a capital sigma has two small forms
                    letters[core] = text.lower().encode().decode("latin-1").translate(_BYTE_CHARS)
                else:
                    alone.add(core)
        self._keep(list(units), [w.decode() for w in units], np.array(list(units.values())), self.tokenizer)
        self._keep(list(letters), list(letters.values()), np.ones(len(letters), int), self.merges)
        alone.update({word[len(core) :] for word, core in marked.items()}.difference(known))
        known.update(zip(alone, (ids.tobytes() for ids in self._ids([word.decode() for word in alone]))))
        for word, core in marked.items():
            known[word] = known[core] + known[word[len(core) :]]

    def _keep(self, words: list[bytes], texts: list[str], units: np.ndarray, tokenizer) -> None:
        """Encodes words of a known number of units together, and tells their ids apart by the marks at the ends of units."""
        at = range(0, len(words), 100)
        for i, ids in zip(at, self._ids([" ".join(texts[i : i + 100]) for i in at], tokenizer), strict=True):
            stops = (4 * np.flatnonzero(self.ends[ids]) + 4)[np.cumsum(units[i : i + 100]) - 1].tolist()
            start, data = 0, ids.tobytes()
            for word, stop in zip(words[i : i + 100], stops, strict=True):
                self.known[word] = data[start:stop]
                start = stop

    def _ids(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]


def word_encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cuts each document's token ids, closed by `end_id`, into pieces of at most `capacity` tokens.

    `tokenizer_path` names the file of a word-end BPE vocabulary that every executor can
    read. A null or empty text is the end id alone. `ids_crc32` checks the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        encoder, texts, ids = word_encoder(tokenizer_path), texts_of(batch), batch.column("doc_id").to_pylist()
        for first in range(0, len(texts), 1000):
            for doc_id, data in zip(ids[first:], encoder.encode(texts[first : first + 1000])):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    for name, value in zip(made, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        made[name].append(value)
        return made

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Returns runs (length, first rank, number, first sequence, offset): the pieces of that
    length with these ranks go to consecutive sequences, each at the offset. Sequences
    with the same free room are handled together.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    sequences = 0

    def put(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in room:
                room[size] = []
                insort(sizes, size)
            room[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = room[size].pop()
                if not room[size]:
                    del room[size], sizes[at]
            else:
                size, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(size // length, left)
            filled = min(number, left // each)
            for i in range(each):
                runs.append((length, rank, filled, first, capacity - size + i * length))
                rank += filled
            left -= each * filled
            put(size - each * length, first, filled)
            put(size, first + filled, number - filled)
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Packs all documents into as few sequences of at most `capacity` tokens as best fit finds.

    One row per piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset (its place there, without gaps from 0). Only
    documents longer than `capacity` are cut. A null text counts as empty and takes one
    token; rows that repeat a doc_id are packed one by one; an empty table gives no rows.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_path, capacity, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]
    ranked = running_total(
        pieces.withColumn("_order", F.xxhash64("doc_id", "piece")),
        ["length"], "_order", ["doc_id", "piece", "ids_crc32"], F.lit(1), "_rank",
    )

    def place(batch: pa.RecordBatch) -> dict:
        made = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
        run = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
        return made | {"sequence_id": run[:, 3] + rank - run[:, 1], "offset": run[:, 4]}

    return map_batches(ranked, place, PLACED)
