"""Exact byte-level BPE in linear time, by backtracking over longest matches.

Two neighbouring tokens are compatible when merging their joined bytes gives the
same two tokens back. The BPE encoding of a word is the only split in which all
neighbours are compatible, so it can be found from left to right: take the longest
vocabulary match that suits the token before it, and step back where none does. A
position that failed once never succeeds, which keeps the search linear. An
Aho-Corasick automaton over the vocabulary (bytes as Latin-1 characters) finds all
matches of a word in one pass; compatibility and whole words are remembered.

A null text counts as empty and has no ids; texts of any length are encoded whole;
rows keep their ids however often an id repeats.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import Memo, read_table, slices, text_column, tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank file: words with their leading space, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_AT_ONCE = 100_000
LONG_TEXT = 1_000_000


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.matches.add_word(token.decode("latin-1"), (len(token), rank))
        self.matches.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = Memo(lambda word: array("I", self.encode_word(word.encode())).tobytes())

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def suits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= 500_000:
                self.compatible.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self.compatible[left, right] = self.merge(a + b) == [a, b]
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        text = word.decode("latin-1")
        longest = [rank for _, (_, rank) in self.matches.iter_long(text)]
        if all(map(self.suits, longest, longest[1:])):
            return longest
        options: list[list[tuple[int, int]]] = [[] for _ in word]  # per start: (end, id), shortest first
        for last, (length, rank) in self.matches.iter(text):
            options[last + 1 - length].append((last + 1, rank))
        failed = bytearray(len(word) + 1)
        path: list[tuple[int, int]] = []  # start and option taken
        ids: list[int] = []
        start, choice = 0, len(options[0]) - 1
        while start < len(word):
            while choice >= 0:
                end, token = options[start][choice]
                if not failed[end] and (not ids or self.suits(ids[-1], token)):
                    break
                choice -= 1
            if choice >= 0:
                path.append((start, choice))
                ids.append(token)
                start = end
                choice = len(options[start]) - 1 if start < len(word) else -1
            else:
                failed[start] = 1
                start, choice = path.pop()
                ids.pop()
                choice -= 1
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers in machine order."""
        if len(text) <= LONG_TEXT:
            return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))
        found = (match.group() for match in self.pattern.finditer(text))
        encoded = []
        while pieces := list(islice(found, PIECES_AT_ONCE)):
            encoded.append(b"".join(map(self.words.__getitem__, pieces)))
        return b"".join(encoded)

    def decode(self, ids: bytes) -> bytes:
        view = memoryview(ids).cast("I")
        return b"".join(
            b"".join(map(self.tokens.__getitem__, view[i : i + PIECES_AT_ONCE].tolist()))
            for i in range(0, len(view), PIECES_AT_ONCE)
        )


@lru_cache(maxsize=1)
def coder(rank_file: bytes) -> ByteBpe:
    """One coder per Python worker, kept between tasks."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and the bytes they decode to.

    Every task reads its share of the texts once; nothing is shuffled. The rank
    file is broadcast: its size is that of the vocabulary, whatever the corpus.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches):
        bpe = coder(ranks.value)
        for batch in slices(batches):
            ids = [bpe.encode(text) for text in text_column(batch)]
            decoded = [bpe.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and of the decoded bytes."""
    return encode_documents(docs, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both sides."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file(RANK_FILE))
