"""Byte-level BPE: encoding texts to token ids and decoding ids to bytes.

The merges run in the tokenizers library. Its vocabulary spells every byte as
one printable character, so a piece of text is mapped byte by byte to that
alphabet before it is merged, and a token's bytes come back through the
reversed table. Merges never cross the pieces of the split pattern, so a
piece has the same ids wherever it stands; each Spark task therefore encodes
a piece once and puts texts together from the known ones with Arrow arrays.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from moodcast.llm.arrow import binaries, text_slices

# How both vocabularies cut text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")

# Pieces that one Python worker remembers: half of this many since the last
# clearing, and half before it.
REMEMBERED = 700_000

# Text encoded at once where only ids are wanted: longer slices repeat more words.
ENCODED_BYTES = 16_000_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """Values made once per key, forgetting those not used for longest when full."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key) or self.make(key)
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: Callable[[], list[tuple[str, str]]], whole_pieces: bool):
        alphabet = byte_alphabet()
        self._spell = {b: c for b, c in enumerate(alphabet)}
        # A piece that is itself a token needs no merging.
        self._whole = vocab if whole_pieces else {}
        self._vocab, self._merges = vocab, merges
        to_byte = {c: b for b, c in enumerate(alphabet)}
        bytes_of = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            if all(c in to_byte for c in token):
                bytes_of[i] = bytes(to_byte[c] for c in token)
        self.n_ids = len(bytes_of)
        self._bytes_of = pa.array(bytes_of, pa.large_binary())
        self._n_bytes = np.array([len(b) for b in bytes_of], dtype=np.int32)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces = _Remembered(self._encode_piece)

    @classmethod
    def from_ranks(cls, content: bytes) -> ByteBpe:
        """From lines of ``base64(token) rank``, where two neighbours merge whenever
        their joined bytes are a token, the lowest rank first."""
        alphabet = byte_alphabet()
        ranks = {"".join(alphabet[b] for b in base64.b64decode(token)): int(rank)
                 for token, rank in (line.split() for line in content.splitlines() if line.strip())}

        def merges() -> list[tuple[str, str]]:
            return [(token[:i], token[i:]) for token in sorted(ranks, key=ranks.get)
                    for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]

        return cls(ranks, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, content: bytes) -> ByteBpe:
        """From a tokenizers JSON file with a byte-level pre-tokenizer and no normalizer."""
        spec = json.loads(content)
        before = spec.get("pre_tokenizer") or {}
        if (before.get("type"), before.get("add_prefix_space"), spec.get("normalizer")) != ("ByteLevel", False, None):
            raise ValueError("the tokenizer file is not plain byte-level BPE")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], lambda: merges, whole_pieces=bool(spec["model"].get("ignore_merges")))

    @cached_property
    def _model(self) -> BPE:
        """Only encoding needs the merges, which take the most memory."""
        return BPE(self._vocab, self._merges(), cache_capacity=0)

    def _encode_piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece.isascii():
            spelled = piece.replace(" ", self._spell[ord(" ")])
        else:
            spelled = piece.encode().decode("latin-1").translate(self._spell)
        if (whole := self._whole.get(spelled)) is not None:
            return array("I", [whole]).tobytes()
        return array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes()

    def _encode_word(self, word: str, before: str = " ") -> bytes:
        """Ids of ``before`` and a word; most words are letters and perhaps one mark."""
        if word.isalpha():
            return self._pieces[before + word]
        if word[:-1].isalpha() and word[-1] in punctuation:
            return self._pieces[before + word[:-1]] + self._pieces[word[-1]]
        last, line_end, first = word.partition("\n")
        if last and first and not last[-1].isspace() and not first[0].isspace():
            return self._encode_word(last, before) + self._pieces[line_end] + self._encode_word(first, "")
        return self._encode_text(before + word)

    def _encode_text(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts``, one after another, and where each text's ids begin and end.

        Texts are cut at every space and each distinct word is looked up once.
        A space begins a piece unless white space stands on both sides of it;
        texts with such a space are cut by the pattern instead.
        """
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        bounds, words = split.offsets.to_numpy(), split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        word, first = words.indices.to_numpy().copy(), bounds[:-1]
        opens = np.array([not w or w[0].isspace() for w in distinct], dtype=bool)[word]
        closes = np.array([not w or w[-1].isspace() for w in distinct], dtype=bool)[word]
        opens[first] = False  # no space comes before a text's first word
        unclear = np.flatnonzero(opens[1:] & closes[:-1]) + 1
        by_pattern = np.unique(np.searchsorted(bounds, unclear, side="right") - 1)

        begun = [self._encode_text(distinct[w]) for w in word[first]]
        word[first] = len(distinct) + np.arange(len(first))
        for i in by_pattern:  # the first word stands for the whole text
            begun[i] = self._encode_text(texts[i].as_py())
            word[bounds[i] + 1:bounds[i + 1]] = len(distinct) + len(first)
        ids = pa.array([*map(self._encode_word, distinct), *begun, b""], pa.large_binary()).take(pa.array(word))
        _, ends, data = ids.buffers()
        return np.frombuffer(data or b"", dtype=np.uint32), np.frombuffer(ends, dtype=np.int64)[bounds] // 4

    def char_starts(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each token of ``encode``, the index of the character in its text that its first byte belongs to."""
        data = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode(), dtype=np.uint8)
        chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        n_bytes = self._n_bytes[ids]
        lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
        return chars[np.cumsum(n_bytes, dtype=np.int32) - n_bytes] - 1 - np.repeat(np.cumsum(lengths, dtype=np.int32) - lengths, np.diff(bounds))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list's tokens, joined; characters split over tokens become whole again."""
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64)])
        _, ends, data = self._bytes_of.take(ids.flatten()).buffers()
        return binaries(data, np.frombuffer(ends, dtype=np.int64)[bounds])


@lru_cache(maxsize=2)
def _loaded(content: bytes) -> ByteBpe:
    return ByteBpe.from_json(content) if content[:1] == b"{" else ByteBpe.from_ranks(content)


def tokenizer_on_tasks(spark: SparkSession, path: str) -> Callable[[], ByteBpe]:
    """A function that gives the tokenizer of file ``path`` inside tasks.

    The file (a tokenizers JSON or a rank file, a few MB) is read once by the
    driver and broadcast, so executors need not see ``path``.
    """
    with open(path, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())
    return lambda: _loaded(content.value)


def encode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ids (array<int>) and char_starts (array<int>) for every row of ``docs``.

    Whole texts are encoded; text that looks like a special token is ordinary
    text. A null or empty text gives empty arrays. Rows are kept as they are,
    repeated or with a null key; other columns are not read.
    """
    bpe = tokenizer_on_tasks(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe()
        for part in text_slices(batches):
            ids, bounds = tokenizer.encode(part.column("text"))
            starts = tokenizer.char_starts(part.column("text"), ids, bounds)
            columns = [pa.ListArray.from_arrays(bounds.astype(np.int32), v.view(np.int32)) for v in (ids, starts)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["key", "ids", "char_starts"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), "text")
            .mapInArrow(run, f"key {kind}, ids array<int>, char_starts array<int>")
            .withColumnRenamed("key", key))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``ids`` stand for.

    Null ids give empty bytes. Characters whose bytes are spread over several
    tokens are whole again, as bytes are joined before any is read as text.
    """
    bpe = tokenizer_on_tasks(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield part.append_column("decoded", tokenizer.decode(part.column("ids")))

    schema = encoded.drop("decoded").schema.add("decoded", "binary")
    return encoded.drop("decoded").mapInArrow(run, schema)
