"""Token ids of a corpus in compressed files with random access.

Documents are encoded in ascending id order and cut into shards. A shard's ids
are stored as a wavelet matrix: one plane of bits per binary digit of an id,
highest first, where each plane holds the ids in the order that the planes
above have sorted them into (zeros before ones). With the number of ones before
every 512th bit, a plane answers rank and select at once, so one token, the
count of an id in a range, or the place of its n-th occurrence are read from the
planes without decoding the shard.

Files are Parquet, written by Spark with its commit protocol: one row per shard
with the ids and lengths of its documents and the wavelet matrix.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotwise.llm.tasks import ship_with_tasks, worker_cache

STRIDE = 512  # bits between two stored ranks
SHARD_TOKENS = 1_000_000
_LETTERS = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]"
SLICE_BYTES = 5_000_000  # text that a task encodes at once: the more, the fewer words come up twice
MOST_WORDS = 300_000  # words whose ids an encoder remembers


@dataclass
class WaveletMatrix:
    """A sequence of ids below 2**width as bit planes with rank directories."""

    length: int
    width: int
    zeros: np.ndarray  # number of 0 bits of each plane
    planes: np.ndarray  # (width, bytes): packed bits, little-endian
    ranks: np.ndarray  # (width, blocks): ones before each stride

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        n, blocks = len(ids), len(ids) // STRIDE + 1
        planes = np.zeros((width, blocks * STRIDE // 8), dtype=np.uint8)
        ranks, zeros = np.zeros((width, blocks), dtype=np.uint32), np.zeros(width, dtype=np.int64)
        for level in range(width):
            ones = (ids >> (width - 1 - level)) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            per_block = np.bitwise_count(planes[level].reshape(blocks, -1)).sum(axis=1, dtype=np.uint32)
            ranks[level, 1:] = np.cumsum(per_block)[:-1]
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros[level] = n - int(ones.sum())
        return cls(n, width, zeros, planes, ranks)

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i >> 3]) >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first `i` bits of a plane."""
        block, plane = i // STRIDE, self.planes[level]
        start = block * STRIDE // 8
        whole = int(np.bitwise_count(plane[start : i >> 3]).sum())
        part = int(plane[i >> 3] & ((1 << (i & 7)) - 1)).bit_count() if i & 7 else 0
        return int(self.ranks[level, block]) + whole + part

    def access(self, i: int) -> int:
        """The id at place `i`."""
        value = 0
        for level in range(self.width):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value = value << 1 | bit
            i = int(self.zeros[level]) + ones if bit else i - ones
        return value

    def _narrow(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` in [start, end) lie below the last plane."""
        for level in range(self.width):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (self.width - 1 - level) & 1:
                start, end = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of `token` in places [start, end)."""
        low, high = self._narrow(token, start, self.length if end is None else end)
        return high - low

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the nth (from 0) `bit` of a plane, by bisection on ranks."""
        low, high = 0, self.length
        while low < high:
            mid = (low + high) // 2
            ones = self._ones(level, mid + 1)
            if (ones if bit else mid + 1 - ones) > nth:
                high = mid
            else:
                low = mid + 1
        return low

    def find(self, token: int, nth: int = 0) -> int:
        """The place of the nth (from 0) occurrence of `token`, -1 if there are fewer."""
        low, high = self._narrow(token, 0, self.length)
        if low + nth >= high:
            return -1
        i = low + nth
        for level in reversed(range(self.width)):
            bit = token >> (self.width - 1 - level) & 1
            i = self._select(level, bit, i - int(self.zeros[level]) if bit else i)
        return i

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        ids = np.zeros(self.length, dtype=np.uint32)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level] :] | np.uint32(1 << (self.width - 1 - level))
            ids = above
        return ids


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of `values` that begin at `starts[order]`, one after the other, and
    where each ends."""
    sizes = lengths[order]
    ends = np.cumsum(sizes)
    small = np.int32 if len(values) + int(sizes.sum()) < 2**31 else np.int64  # half the memory
    places = np.repeat((starts[order] - (ends - sizes)).astype(small), sizes)
    places += np.arange(len(places), dtype=small)
    return values[places], ends


class WordEncoder:
    """Encodes texts with a `tokenizers` file word by word, each different word once as
    long as it is remembered.

    Right for tokenizers that drop white space and never join what stands on
    both sides of it, so a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.width = int(len(self.ends_word) - 1).bit_length()
        self.groups = [(r"^[a-z]+$", self._ids_of_plain_words), (f"^{_LETTERS}+$", self._ids_of_letter_runs), ("", self._ids_of_each)]
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.empty(0, np.uint32)
        self.starts, self.lengths = np.empty((2, 0), dtype=np.int64)  # of each word's ids

    def _ids_of_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of a-z, which need no preparation before they are cut."""
        found = list(map(self.tokenizer.model.tokenize, words))
        return np.array([token.id for tokens in found for token in tokens], dtype=np.uint32), np.array(list(map(len, found)), dtype=np.int64)

    def _ids_of_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of `words` in a row, and how many each has."""
        found = [np.array(f.ids, dtype=np.uint32) for f in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate([*found, np.empty(0, np.uint32)]), np.array([len(f) for f in found], dtype=np.int64)

    def _ids_of_letter_runs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same, many words at a time: each is a run of letters, so it is cut where
        a word ends."""
        ids, sizes = [], []
        for start in range(0, len(words), 1024):
            some = words[start : start + 1024]
            found = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            lengths = np.diff(np.flatnonzero(self.ends_word[found]), prepend=-1)
            if len(lengths) != len(some):  # a letter that the tokenizer takes apart
                found, lengths = self._ids_of_each(some)
            ids.append(found)
            sizes.append(lengths)
        return np.concatenate([*ids, np.empty(0, np.uint32)]), np.concatenate([*sizes, np.empty(0, np.int64)])

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Places of different `words` in memory, where new ones are added. Once it is full
        it starts afresh, and frequent words soon come up again."""
        if len(self.words) > MOST_WORDS:
            self._forget()
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        found, order, left = [], [], np.arange(len(new))
        for pattern, ids_of in self.groups:
            some = new.take(pa.array(left))
            fits = pc.match_substring_regex(some, pattern)
            found.append(ids_of(some.filter(fits).to_pylist()))
            fits = fits.to_numpy(zero_copy_only=False)
            order.append(left[fits])
            left = left[~fits]
        ids, sizes, order = (np.concatenate(x) for x in (*zip(*found), order))
        starts, lengths = np.empty((2, len(sizes)), dtype=np.int64)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes + len(self.ids), sizes
        self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate([self.ids, ids])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        return pc.index_in(words, value_set=self.words).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` in a row, and how many each text has."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        # a letter run and the sign after it are encoded apart anyway
        spelled = words.dictionary
        stopped = pc.match_substring_regex(spelled, f'^{_LETTERS}+[.,;:!?)"]$')
        heads = pc.if_else(stopped, pc.utf8_slice_codeunits(spelled, 0, -1), spelled)
        tails = pc.if_else(stopped, pc.utf8_slice_codeunits(spelled, -1), "")
        heads = pc.if_else(pc.match_substring_regex(heads, "^[A-Za-z]+$"), pc.ascii_lower(heads), heads)
        pieces = pa.chunked_array([heads, tails]).combine_chunks().dictionary_encode()

        places = self._remember(pieces.dictionary)

        head_and_tail = pieces.indices.to_numpy(zero_copy_only=False).reshape(2, -1).T.ravel()
        ids, ends = _gather(self.ids, self.starts, self.lengths, places[head_and_tail])
        ends = ends[1::2]
        lengths = np.diff(ends, prepend=0)
        ids, ends = _gather(ids, ends - lengths, lengths, words.indices.to_numpy(zero_copy_only=False))
        edges = np.concatenate([[0], ends])[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        return ids, np.diff(edges)


def _encoder(tokenizer_json: str) -> WordEncoder:
    kept = worker_cache("encoders")
    key = zlib.crc32(tokenizer_json.encode()), len(tokenizer_json)
    if key not in kept:
        kept[key] = WordEncoder(tokenizer_json)
    return kept[key]


def slices_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, in order, in record batches that end once they have `size`
    bytes of text."""
    held, so_far = [], 0
    for batch in batches:
        first = 0
        for place, length in enumerate(pc.binary_length(batch.column("text")).to_pylist(), 1):
            so_far += length or 0
            if so_far >= size:
                yield pa.concat_batches([*held, batch.slice(first, place - first)])
                held, so_far, first = [], 0, place
        if first < batch.num_rows:
            held.append(batch.slice(first))
    if held:
        yield pa.concat_batches(held)


_SHARD = pa.schema(
    [
        ("part", pa.int32()),  # the writing task, in order of ids
        ("start", pa.int64()),  # ids that this task wrote before this shard
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.binary()),  # little-endian 64-bit integers, as are doc_tokens and zeros
        ("doc_tokens", pa.binary()),
        ("width", pa.int32()),
        ("zeros", pa.binary()),
        ("planes", pa.binary()),
        ("ranks", pa.binary()),
    ]
)
_SHARD_DDL = "part int, start bigint, n_tokens bigint, doc_ids binary, doc_tokens binary, width int, zeros binary, planes binary, ranks binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every whole text of `docs` with the tokenizer in `tokenizer_file`,
    end each document with `end_id`, and write the shards to the new folder
    `path` in ascending id order.

    A null text has only the end id. Rows without an id come first, under the
    lowest 64-bit integer. Repeated ids stand side by side. A shard ends with a
    document once it has `shard_tokens` ids, so a task holds one shard and one
    batch of texts at a time. An empty table gives files without shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # its text goes along with the tasks
        tokenizer_json = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        written, held, doc_ids, doc_tokens = 0, [], [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), encoder.width)
            row = {
                "part": part,
                "start": written,
                "n_tokens": matrix.length,
                "doc_ids": np.concatenate(doc_ids).astype("<i8").tobytes(),
                "doc_tokens": np.concatenate(doc_tokens).astype("<i8").tobytes(),
                "width": matrix.width,
                "zeros": matrix.zeros.astype("<i8").tobytes(),
                "planes": matrix.planes.tobytes(),
                "ranks": matrix.ranks.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_SHARD)

        for some in slices_of(batches, min(SLICE_BYTES, 4 * shard_tokens)):
            ids, counts = encoder.encode(some.column("text"))
            held.append(np.insert(ids, np.cumsum(counts), end_id))
            doc_ids.append(some.column("id").to_numpy(zero_copy_only=False))
            doc_tokens.append(counts + 1)
            if sum(map(len, held)) >= shard_tokens:
                yield shard()
                written += sum(map(len, held))
                held, doc_ids, doc_tokens = [], [], []
        if held:
            yield shard()
        pa.default_memory_pool().release_unused()  # the worker lives on

    lowest = F.lit(-(2**63)).cast("bigint")
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), lowest).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(pack, _SHARD_DDL).write.option("compression", "zstd").parquet(path)


def shard_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of the token files."""
    width = row["width"]
    planes, ranks = np.frombuffer(row["planes"], np.uint8), np.frombuffer(row["ranks"], "<u4")
    return WaveletMatrix(row["n_tokens"], width, np.frombuffer(row["zeros"], "<i8"), planes.reshape(width, -1), ranks.reshape(width, -1))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, start, ids` of every document in the token files under `path`:
    how many ids of other documents precede it, and its own, end id included,
    as little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):  # one shard in memory at a time
                raw = shard_matrix(row).decode().astype("<u4").tobytes()
                doc_ids, ends = np.frombuffer(row["doc_ids"], "<i8"), np.cumsum(np.frombuffer(row["doc_tokens"], "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                ids = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": doc_ids, "part": np.full(len(ids), row["part"], np.int32), "start": starts + row["start"], "ids": pa.array(ids, pa.binary())}
                )

    shards = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per writing task, so small enough to send to every reader
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    docs = shards.mapInArrow(unpack, "doc_id bigint, part int, start bigint, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


ship_with_tasks(__name__)
