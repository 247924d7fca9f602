"""Packing tokenized documents into sequences by vector best-fit.

Whole texts are tokenized, and only documents longer than a sequence are cut. Every
sequence has a capacity of tokens, of documents and of attention cost (the sum of
squared piece lengths), and a piece goes into the open sequence that fits under all
three and scores best.

Each task packs what it tokenizes, group by group, so token ids are written where
they arise. A group's emptiest sequences are taken apart again; a second round
packs their pieces together with those of all other groups.

Defined cases: a NULL or empty text is a document holding just the end token;
repeated rows are packed as often as they occur; an empty table gives no rows;
further columns are ignored, so their names cannot clash.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import staged
from basketry.llm.words import WordReader, Words, slices

PIECE_SCHEMA = ("doc_id {id}, piece int, start long, length long, ids_crc32 long, ids array<int>, "
                "sequence_id long, offset long, row long, loose boolean")
PLACE_SCHEMA = "row long, sequence_id long, offset long"

# Sequences that a task fills at a time: enough to fill up, few enough to hold in
# memory. One in LOOSE_SHARE of them, the emptiest, is packed again.
GROUP_SEQUENCES = 256
LOOSE_SHARE = 32
CACHED_WORDS = 300_000

# Characters before the first combining mark are in normal form already.
FIRST_MARK = "\u0300"

# How much room for tokens, documents and attention cost counts in the choice of a sequence.
WEIGHTS = (1.0, 1.0, 1.0)


class WordTokenizer:
    """Token ids of words under a word-level BPE vocabulary file.

    Such a vocabulary (lower-cased, white space dropped, ``</w>`` at word ends)
    never merges across white space, so a text's ids are its words' ids in
    order, and each distinct word needs encoding only once. Its merges are
    numbered as its tokens are, which is the order of tiktoken's ranks.
    """

    def __init__(self, spec: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        self.whole = Tokenizer.from_str(spec)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        # Byte-level vocabularies write each byte as a printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks = {}
        for token, rank in parsed["model"]["vocab"].items():
            if token not in self.special:
                text = token.removesuffix("</w>")
                # 0xFF marks the end of a word; UTF-8 never contains it.
                ranks[bytes(byte[c] for c in text) + b"\xff" * (text != token)] = rank
        self.encode_part = tiktoken.Encoding(
            "words", pat_str=r"\S+", mergeable_ranks=ranks,
            special_tokens={})._core_bpe.encode_single_piece
        self.known: dict[int, bytes] = {}
        self.seen_parts: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        if "<" in word and any(s in word for s in self.special):
            return self.whole.encode(word, add_special_tokens=False).ids
        if max(word) >= FIRST_MARK:
            if any(map(unicodedata.combining, word)):  # their order depends on the Unicode version
                return self.whole.encode(word, add_special_tokens=False).ids
            word = unicodedata.normalize("NFC", word)
        # Only a sigma's lower case depends on its neighbours in Python, not in the vocabulary.
        word = "".join(c.lower() for c in word) if "Σ" in word else word.lower()
        ids = []
        for part in [word] if word.isascii() and word.isalpha() else self.parts.findall(word):
            found = self.seen_parts.get(part)
            if found is None:
                found = self.seen_parts[part] = self.encode_part(part.encode() + b"\xff")
            ids += found
        return ids

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many come from each word."""
        codes, where, which = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.seen_parts.clear()
        encoded, data = [], words.data.tobytes()
        for code, begin, end in zip(codes.tolist(), words.starts[where].tolist(), words.ends[where].tolist()):
            ids = self.known.get(code)
            if ids is None:
                ids = self.known[code] = array("I", self.encode_word(data[begin:end].decode())).tobytes()
            encoded.append(ids)
        pool = np.frombuffer(b"".join(encoded), dtype="<u4")
        counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        begins = np.cumsum(counts) - counts
        counts, begins = counts[which], begins[which]
        ends = np.cumsum(counts)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)
        return pool[place], counts


def cut_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents of these lengths: document, number, start and length."""
    count = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = piece * capacity
    return doc, piece, start, np.minimum(lengths[doc] - start, capacity)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece, longest pieces first.

    ``capacity`` and ``weights`` are (tokens, documents, attention cost). Of the
    open sequences that fit, ``rule`` "norm" takes the one with the least
    weighted norm of what would stay free, "dot" the one whose free capacity
    has the largest weighted product with the piece's demand. A piece that alone exceeds
    a capacity gets a sequence of its own.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    shortest = demand.min(axis=0) if len(lengths) else None
    free = np.empty((0, 3))
    label = np.empty(0, dtype=np.int64)
    filled: list[int] = []
    for piece in np.argsort(-lengths, kind="stable"):
        left = free - demand[piece]
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            if rule == "dot":
                pick = fits[np.argmax((free[fits] * demand[piece]) @ weights)]
            else:
                pick = fits[np.argmin((left[fits] ** 2) @ weights)]
            free[pick] = left[pick]
        else:
            pick = len(free)
            free = np.vstack([free, 1 - demand[piece]])
            label = np.append(label, len(filled))
            filled.append(0)
        own = label[pick]
        sequence[piece], offset[piece] = own, filled[own]
        filled[own] += int(lengths[piece])
        if (free[pick] < shortest - 1e-12).any():  # nothing fits here any more
            free, label = np.delete(free, pick, axis=0), np.delete(label, pick)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   max_documents: int | None = None, max_attention: int | None = None,
                   weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents, each with ``end_id`` after it, and pack them into sequences.

    Columns: ``doc_id, piece`` (from 0), ``start`` (ids before it), ``length,
    ids_crc32`` (of little-endian 32-bit ids), ``ids``, ``sequence_id`` and the
    gapless ``offset`` there: a sequence is the ``ids`` of its pieces in this order.
    Unless given, the limits on documents and attention cost are those that a full
    sequence cannot exceed. ``tokenizer_file`` is read once by the caller's process.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    limits = np.array([capacity, max_documents or capacity, max_attention or capacity ** 2], dtype=float)
    group_tokens = GROUP_SEQUENCES * capacity

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, tokenizer = WordReader(), WordTokenizer(spec.value)
        first_row = first_sequence = TaskContext.get().partitionId() << 40

        def placed(held: list[tuple]) -> pa.RecordBatch:
            nonlocal first_row, first_sequence
            doc_id = pa.concat_arrays([names for names, *_ in held])
            ids, piece, start, length = (np.concatenate(part) for part in list(zip(*held))[1:])
            ends = np.cumsum(length)
            crc = [zlib.crc32(ids[end - size:end]) for end, size in zip(ends.tolist(), length.tolist())]
            sequence, offset = best_fit(length, limits, np.array(weights), rule)
            filled = np.bincount(sequence, weights=length)
            emptiest = np.argsort(filled, kind="stable")[:-(-len(filled) // LOOSE_SHARE)]
            row = first_row + np.arange(len(length))
            columns = [doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                       pa.array(crc, pa.int64()),
                       pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view(np.int32)),
                       pa.array(first_sequence + sequence), pa.array(offset), pa.array(row),
                       pa.array(np.isin(sequence, emptiest))]
            first_row += len(length)
            first_sequence += len(filled)
            return pa.RecordBatch.from_arrays(columns, [
                "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset", "row", "loose"])

        held, tokens = [], 0
        for part in (s for batch in batches for s in slices(batch)):
            words = reader.read(part["text"])
            ids, counts = tokenizer.encode(words)
            before = np.append(0, np.cumsum(counts))[words.first]
            ids = np.insert(ids, before[1:], end_id).astype("<u4")
            doc, *pieces = cut_lengths(np.diff(before) + 1, capacity)
            held.append((part["doc_id"].take(pa.array(doc)), ids, *pieces))
            tokens += len(ids)
            if tokens >= group_tokens:
                yield placed(held)
                held, tokens = [], 0
        if held:
            yield placed(held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = staged(docs.mapInArrow(fill, PIECE_SCHEMA.format(id=kind)), "pieces")
    loose = pieces.where("loose").select("row", "length")
    groups = -(-(loose.agg(F.sum("length")).first()[0] or 1) // group_tokens)

    def refill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")  # the same order on every run
        sequence, rows["offset"] = best_fit(rows["length"].to_numpy(), limits, np.array(weights), rule)
        # Sequences of the first round have numbers from 0 on.
        rows["sequence_id"] = -1 - (int(key[0]) << 32) - sequence
        return rows[["row", "sequence_id", "offset"]]

    group = F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")
    places = (loose.select("row", "length", group).repartition(groups, "group")
              .groupBy("group").applyInPandas(refill, PLACE_SCHEMA))
    again = pieces.where("loose").drop("sequence_id", "offset").join(places, "row")
    return pieces.where("not loose").unionByName(again).drop("row", "loose")
