"""Token ids in raw binary shards with constant-time access by document key.

A shard is two files. ``NAME.ids`` holds nothing but token ids, document after
document, as little-endian unsigned integers (16 bits where the vocabulary allows,
else 32). ``NAME.index`` (numpy archive) is a minimal perfect hash over the shard's
document keys: each key has a slot of its own, without gaps, that stores a 32-bit
fingerprint, the first id's position and the number of ids. Keys themselves are not
stored; a key that the shard lacks is told by its fingerprint.

The hash is a cascade of bit arrays. A key that no other key meets at its place in
the first array owns that bit; the others try the next array. The slot is the
number of set bits before the key's own.

Shards follow the ids' order, so the corpus is the shards one after another. Each
task writes files under new names and reports them with its rows; a task that is
run again writes new ones, and only files that the stored key table names are read.

Odd rows: null texts hold the end id alone; a null id is a key like any other and
comes first; repeated ids are told apart by their copy number, from 0.
"""

from __future__ import annotations

import io
import uuid
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm.common import LONGEST_MEMO_KEY, Memo, read_table, scratch_path, slices, stored, text_column, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WORDS_AT_ONCE = 4096
SPARE_PLACES = 2  # places per key in each bit array
FINGERPRINT = 1 << 20  # hash number used for fingerprints, beyond that of any bit array


def mixed(keys: np.ndarray, number: int) -> np.ndarray:
    """The hash of number ``number`` of 64-bit keys (the finaliser of splitmix64)."""
    x = keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def document_keys(ids: list[int | None], copies: list[int]) -> np.ndarray:
    """64-bit keys of (document id, copy number)."""
    known = np.array([0 if i is None else i for i in ids], np.int64).view(np.uint64)
    null = np.array([i is None for i in ids], np.uint64)
    return mixed(known, 0) ^ mixed(np.array(copies, np.uint64) * np.uint64(2) + null, 1)


class KeyIndex:
    """Minimal perfect hash from document keys to (start, length)."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, records: np.ndarray):
        self.sizes, self.bits, self.records = sizes, bits, records
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self.rank = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        arrays, left = [], keys
        while len(left):
            size = SPARE_PLACES * len(left) + 1
            place = (mixed(left, len(arrays)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            arrays.append(alone)
            left = left[~alone[place]]
        kind = [("fingerprint", "<u4"), ("start", "<u8"), ("length", "<u8")]
        bits = np.concatenate(arrays) if arrays else np.zeros(0, bool)
        index = cls(np.array([len(a) for a in arrays], np.int64), bits, np.zeros(len(keys), kind))
        slots = index.slots(keys)
        index.records["fingerprint"][slots] = mixed(keys, FINGERPRINT).astype("<u4")
        index.records["start"][slots], index.records["length"][slots] = starts, lengths
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots; -1 where no bit array has the key."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for number, size in enumerate(self.sizes.tolist()):
            place = self.starts[number] + (mixed(keys[open_], number) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            found[open_[hit]] = self.rank[place[hit]]
            open_ = open_[~hit]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' records, with length 0 and start 0 for keys that are not here."""
        slots = self.slots(keys)
        records = self.records[slots] if len(self.records) else np.zeros(len(keys), self.records.dtype)
        absent = (slots < 0) | (records["fingerprint"] != mixed(keys, FINGERPRINT).astype("<u4"))
        records = records.copy()
        records[absent] = 0
        return records

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=np.packbits(self.bits), n=len(self.bits), records=self.records)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        file = np.load(io.BytesIO(data))
        return cls(file["sizes"], np.unpackbits(file["bits"], count=int(file["n"])).astype(bool), file["records"])


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins words across white space.

    New words are handed to the tokenizer many at a time; known ones are looked up.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = Memo(lambda word: self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids), 800_000)

    def packed(self, ids) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > self.words.limit:
            self.words.clear()
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = self.packed(found.ids)
            word_ends = np.cumsum([len(word) + 1 for word in some])
            token_starts = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            ends = np.searchsorted(token_starts, word_ends) * self.kind.itemsize
            start = 0
            for word, end in zip(some, ends.tolist()):
                self.words[word] = ids[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        # Looked up one by one: a difference from the memo's keys would go through the whole memo.
        self.learn([w for w in set().union(*split) if w not in self.words and len(w) <= LONGEST_MEMO_KEY])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, definition: bytes, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into shards under ``folder``; returns the stored key table.

    One row per document: shard (number, in id order), file, doc_id, copy, n_tokens.
    ``folder`` must be a place that all executors reach.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches):
        tokenizer = word_tokenizer(shared.value)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        end, width = tokenizer.packed([end_id]), tokenizer.kind.itemsize
        keys, lengths, last, copy = [], [], object(), 0
        with system.open_output_stream(f"{path}/{name}.ids") as payload:
            for batch in slices(batches):
                doc_ids, copies = batch.column("doc_id").to_pylist(), []
                for doc_id in doc_ids:
                    copy = copy + 1 if doc_id == last else 0
                    last = doc_id
                    copies.append(copy)
                encoded = [ids + end for ids in tokenizer.encode(text_column(batch))]
                payload.write(b"".join(encoded))
                n = [len(ids) // width for ids in encoded]
                keys.append(document_keys(doc_ids, copies))
                lengths.append(np.array(n, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(n), pa.int32()), pa.array([name] * len(n)), batch.column("doc_id"),
                     pa.array(copies, pa.int64()), pa.array(n, pa.int64())],
                    ["shard", "file", "doc_id", "copy", "n_tokens"],
                )
        if keys:
            sizes = np.concatenate(lengths)
            index = KeyIndex.build(np.concatenate(keys), np.cumsum(sizes) - sizes, sizes)
            with system.open_output_stream(f"{path}/{name}.index") as out:
                out.write(index.to_bytes())

    order = ["doc_id", F.octet_length("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "shard int, file string, doc_id long, copy long, n_tokens long"
    return stored(ordered.mapInArrow(write, schema), "token-keys")


class ShardReader:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str, kind: np.dtype):
        system, path = fs.FileSystem.from_uri(folder)
        with system.open_input_stream(f"{path}/{name}.index") as file:
            self.index = KeyIndex.from_bytes(file.read())
        self.payload = system.open_input_file(f"{path}/{name}.ids")
        self.kind = kind

    def read(self, start: int, length: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self.payload.read_at(length * width, start * width), self.kind)


def read_token_files(keys: DataFrame, folder: str, definition: bytes) -> DataFrame:
    """Look up every key of the key table in its shard.

    Returns doc_id, start (ids of all documents before it), n_tokens and the ids'
    CRC-32 as unsigned 32-bit integers.
    """
    totals = keys.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # one row per shard
    before = dict(zip([row.shard for row in totals], np.cumsum([0] + [row.n for row in totals]).tolist()))
    kind = WordTokenizer(definition).kind

    def read(batches):
        name, reader = None, None
        for batch in batches:
            files, shards = batch.column("file").to_pylist(), batch.column("shard").to_pylist()
            doc_ids, copies = batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist()
            edges = [i for i in range(len(files)) if i == 0 or files[i] != files[i - 1]] + [len(files)]
            for low, high in zip(edges, edges[1:]):
                if files[low] != name:
                    name = files[low]
                    reader = ShardReader(folder, name, kind)
                found = reader.index.find(document_keys(doc_ids[low:high], copies[low:high]))
                starts, lengths = found["start"].tolist(), found["length"].tolist()
                sums = [zlib.crc32(reader.read(s, n).astype("<u4").tobytes()) for s, n in zip(starts, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array([before[shards[low]] + s for s in starts], pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return keys.select("shard", "file", "doc_id", "copy").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files and read every document back by its key."""
    definition = tokenizer_file(TOKENIZER)
    folder = scratch_path(spark, "token-files")
    keys = write_token_files(read_table(spark, data_dir, "documents"), definition, folder)
    return read_token_files(keys, folder, definition)
