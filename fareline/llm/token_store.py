"""Token ids as Arrow files of equal-length sequences.

Documents are tokenised in ascending ``doc_id`` order and their ids, each document
closed by an end id, are packed into sequences of one length. A shard is an Arrow file
whose batches hold two fixed-size lists per row, ``ids`` and ``mask`` (false for the
padding of the shard's last row), so a trainer can map it into memory and reach any
sequence without copying. A second small file beside it lists where each document lies.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import read_corpus, text_rows
from fareline.session import job, scratch_path
from fareline.sinks.tables import materialize

SEQUENCE_LENGTH = 2048
END_ID = 2
# Sequences written as one Arrow batch.
BATCH_ROWS = 256
# Texts whose distinct words are encoded together.
TEXTS_AT_ONCE = 2500
# Words encoded as one text.
WORDS_AT_ONCE = 20_000

_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
# White space before a blank may join it in one token, so such texts are cut only at other blanks.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
_WORD_START = re.compile(r"(?<=\S)(?= )")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\xaa\xb5\xba")
_encoders: dict[str, WordEncoder] = {}


class Pieces:
    """Token ids of several strings, one after another, and where each begins (one more than strings)."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.bounds = ids, bounds

    @staticmethod
    def chain(parts: list[Pieces]) -> Pieces:
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        return Pieces(np.concatenate([part.ids for part in parts]), np.append(0, np.cumsum(sizes)))

    def take(self, places: np.ndarray) -> Pieces:
        """The strings at ``places``, in that order."""
        begin = self.bounds[places]
        bounds = np.append(0, np.cumsum(self.bounds[places + 1] - begin))
        return Pieces(self.ids[np.repeat(begin - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])], bounds)


class WordEncoder:
    """A byte-level tokenizer that encodes each distinct word of a group of texts once.

    Its merges never cross the start of a word (a blank after a non-blank character), so the
    ids of a text are those of its words in order. Strings with an id of their own, such as an
    end mark, may hold or cross such places, so texts with one of them are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        blank, = {self.tokenizer.id_to_token(i)[0] for i in self.tokenizer.encode(" ").ids}
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a blank
        self.opens[[i for token, i in vocabulary.items() if token.startswith(blank)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 16-bit ids of each text; there are no null texts."""
        lists = pc.split_pattern(texts, " ")
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        runs = pc.match_substring_regex(texts, _SPACE + " ").to_numpy(zero_copy_only=False)
        odd = np.flatnonzero(whole | runs)
        counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
        words = lists.flatten()
        if len(odd):
            # These texts are cut in another way; their words follow those of all others.
            cut = []
            for i in odd:
                head, *tail = [texts[i].as_py()] if whole[i] else _WORD_START.split(texts[i].as_py())
                cut.append([head, *(part[1:] for part in tail)])
            kept = np.ones(len(texts), bool)
            kept[odd] = False
            words = pa.concat_arrays([words.filter(pa.array(np.repeat(kept, counts))),
                                      pa.array([word for part in cut for word in part], words.type)])
            counts = np.concatenate([counts[kept], [len(part) for part in cut]]).astype(np.int64)
            order = np.concatenate([np.flatnonzero(kept), odd])
        else:
            order = np.arange(len(texts))
        bounds = np.append(0, np.cumsum(counts))
        # The first word of a text has no blank before it.
        first = np.zeros(len(words), bool)
        first[bounds[:-1]] = True
        tails = words.filter(pa.array(~first)).dictionary_encode()
        places = np.empty(len(words), np.int64)
        places[~first] = tails.indices.to_numpy()
        places[first] = len(tails.dictionary) + np.arange(len(texts))
        pieces = Pieces.chain([self._encode_words(tails.dictionary), self._encode_each(words.filter(pa.array(first)))])
        encoded: list[bytes] = [b""] * len(texts)
        for i, begin, end in zip(order.tolist(), bounds.tolist(), bounds[1:].tolist()):
            encoded[i] = pieces.take(places[begin:end]).ids.tobytes()
        return encoded

    def _encode_each(self, texts: pa.Array) -> Pieces:
        ids = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        sizes = np.array([len(part) for part in ids], np.int64)
        return Pieces(np.array([i for part in ids for i in part], "<u2"), np.append(0, np.cumsum(sizes)))

    def _encode_joined(self, words: pa.Array) -> Pieces:
        """Encode words, many as one text: each begins where a token begins with a blank."""
        parts = [Pieces(np.zeros(0, "<u2"), np.zeros(1, np.int64))]
        for start in range(0, len(words), WORDS_AT_ONCE):
            group = words.slice(start, WORDS_AT_ONCE).to_pylist()
            encoded, = self.tokenizer.encode_batch_fast([" " + " ".join(group)], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u2")
            bounds = np.append(np.flatnonzero(self.opens[ids]), len(ids))
            if len(bounds) != len(group) + 1:
                raise ValueError("the tokenizer joins words")
            parts.append(Pieces(ids, bounds))
        return Pieces.chain(parts)

    def _encode_words(self, words: pa.Array) -> Pieces:
        """Ids of distinct words, each with a blank before it.

        Marks after letters are tokens of their own, so such words are put together from both.
        """
        # White space at the end of a word, or a word of blanks only, could join the next blank.
        alone = pc.match_substring_regex(words, f"^$| |{_SPACE}$")
        stems = pc.ascii_rtrim(words, characters=_MARKS)
        marked = pc.and_(pc.not_equal(stems, words), pc.match_substring_regex(stems, f"^[{_LETTERS}]+$"))
        stems = pc.if_else(marked, stems, words)
        plain = stems.filter(pc.invert(alone)).unique()
        single = words.filter(alone)
        marks = pc.utf8_ltrim(words.filter(marked), characters=_LETTERS).dictionary_encode()
        pieces = Pieces.chain([self._encode_joined(plain), self._encode_each(pc.binary_join_element_wise("", single, " ")),
                               self._encode_each(marks.dictionary)])
        alone, marked = (flags.to_numpy(zero_copy_only=False) for flags in (alone, marked))
        # One or two pieces a word: itself or its letters, then its marks.
        count = 1 + marked.astype(np.int64)
        start = np.cumsum(count) - count
        places = np.empty(count.sum(), np.int64)
        places[start[~alone]] = pc.index_in(stems.filter(pa.array(~alone)), plain).to_numpy()
        places[start[alone]] = len(plain) + np.arange(len(single))
        places[start[marked] + 1] = len(plain) + len(single) + marks.indices.to_numpy()
        joined = pieces.take(places)
        return Pieces(joined.ids, joined.bounds[np.append(start, len(places))])


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _sequences(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class ShardWriter:
    """Packs ids into sequences and writes them as they fill up."""

    def __init__(self, path: str, length: int):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        self.length, self.schema = length, _sequences(length)
        self.sinks = [store.open_output_stream(inner), store.open_output_stream(f"{inner}.index")]
        self.files = [pa.ipc.new_file(self.sinks[0], self.schema), pa.ipc.new_file(self.sinks[1], _INDEX)]
        self.waiting: list[bytes] = []
        self.size = self.total = self.documents = 0

    def add(self, doc_ids: pa.Array, encoded: list[bytes]) -> None:
        sizes = np.array([len(ids) // 2 for ids in encoded], np.int64)
        starts = self.total + np.cumsum(sizes) - sizes
        self.files[1].write_batch(pa.RecordBatch.from_arrays(
            [doc_ids.cast(pa.int64()), pa.array(starts), pa.array(sizes)], schema=_INDEX))
        self.total += int(sizes.sum())
        self.documents += len(encoded)
        for ids in encoded:
            self.waiting.append(ids)
            self.size += len(ids)
            if self.size >= 2 * self.length * BATCH_ROWS:
                self._write(final=False)

    def _write(self, final: bool) -> None:
        flat = np.frombuffer(b"".join(self.waiting), "<u2")
        rows = -(-len(flat) // self.length) if final else len(flat) // self.length
        whole, rest = flat[:rows * self.length], flat[rows * self.length:]
        mask = np.ones(rows * self.length, bool)
        mask[len(whole):] = False
        whole = np.pad(whole, (0, len(mask) - len(whole)))
        for first in range(0, rows, BATCH_ROWS):
            part = slice(first * self.length, min(first + BATCH_ROWS, rows) * self.length)
            self.files[0].write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(values[part]), self.length)
                 for values in (whole, mask)], schema=self.schema))
        self.waiting, self.size = [rest.tobytes()], rest.nbytes

    def close(self) -> None:
        self._write(final=True)
        for file, sink in zip(self.files, self.sinks):
            file.close()
            sink.close()


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str,
                       length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts in ``doc_id`` order into Arrow files below ``folder``.

    Returns one row per shard, in order: ``shard``, ``path``, ``n_docs``, ``n_tokens`` and
    ``start``, the ids in all shards before it. Ties in ``doc_id`` are ordered by text, null
    ids come first, and a null or empty text holds the end id alone. Each task
    attempt writes files of its own; only those of successful tasks are listed. A table
    without rows gives no shards. Ids must fit 16 bits. ``folder`` and ``tokenizer_path`` must be reachable
    from every executor.
    """
    end = int(end_id).to_bytes(2, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            writer = writer or ShardWriter(path, length)
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                writer.add(part.column("doc_id"), [ids + end for ids in encode(part.column("text"))])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_docs": [writer.documents],
                                              "n_tokens": [writer.total]})

    ordered = text_rows(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = materialize(ordered.mapInArrow(write, "shard long, path string, n_docs long, n_tokens long"),
                         "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_shard(path: str) -> tuple[np.ndarray, pa.Table]:
    """All ids of a shard without padding, and its document index.

    Local files are mapped into memory, so the id batches are views of the file.
    """
    store, inner = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    opened = [pa.memory_map(p) if local else store.open_input_file(p) for p in (inner, f"{inner}.index")]
    sequences, index = (pa.ipc.open_file(f) for f in opened)
    ids = [sequences.get_batch(i).column("ids").flatten().to_numpy() for i in range(sequences.num_record_batches)]
    rows = index.read_all()
    n_tokens = int(np.sum(rows["n_tokens"].to_numpy())) if rows.num_rows else 0
    return np.concatenate(ids or [np.zeros(0, np.uint16)])[:n_tokens], rows


def document_checks(shards: DataFrame) -> DataFrame:
    """Read shards back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                ids, rows = read_shard(path)
                starts, sizes = rows["start"].to_numpy(), rows["n_tokens"].to_numpy()
                checks = [zlib.crc32(ids[a:a + n].astype("<u4").tobytes()) for a, n in zip(starts, sizes)]
                yield from pa.Table.from_arrays(
                    [rows["doc_id"], pa.array(starts + before), pa.array(sizes), pa.array(checks, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"]).combine_chunks().to_batches()

    spread = shards.select("path", "start").repartition(max(shards.count(), 1), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


@job
def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise all ``documents`` into Arrow shards and report each document as read back.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return document_checks(write_token_shards(docs, scratch_path(spark, "tokens"), path))
