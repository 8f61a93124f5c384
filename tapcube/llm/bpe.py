"""Byte-level BPE by dynamic programming over byte prefixes.

The BPE tokens of a byte string are fixed by the last token of each of its
prefixes: the tokens of a prefix are those of a shorter prefix plus one more.
Exactly one last token fits each prefix, and a token fits when BPE would leave
it and its predecessor side by side.  The table grows in linear time, can be
appended to exactly, and after an edit is rebuilt only near the edit.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import table, text_or_empty

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose tokens a task remembers.
REMEMBERED = 1 << 18
REMEMBERED_CHARS = 64
#: Lengths in bytes of the beginnings whose tables are kept for pieces to come.
HEADS = (12, 8, 5)

_NEVER = 1 << 62


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of base64 token and rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line.strip())}


class Vocabulary:
    """Token ranks, with the last merge that makes each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        #: Tokens that BPE can produce; a rank file may hold others.
        self.usable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        self.known_fits: dict[tuple[int, int], bool] = {}
        for rank in sorted(self.bytes_of):
            parts = self._merge(self.bytes_of[rank], rank)
            if len(parts) == 2:
                self.left[rank], self.right[rank] = parts
                self.usable[self.bytes_of[rank]] = rank
        #: By the last bytes (four at most) of a text: lengths of the tokens it can end with.
        self.endings: dict[bytes, list[int]] = {}
        self._lengths: dict[bytes, set[int]] = defaultdict(set)
        for token in self.usable:
            self._lengths[token[-4:]].add(len(token))

    def lengths_at(self, tail: bytes) -> list[int]:
        """Lengths, falling, of the tokens that a text with this tail can end with."""
        if len(self.endings) >= REMEMBERED:
            self.endings.clear()
        own = set().union(*(self._lengths.get(tail[i:], ()) for i in range(len(tail))))
        self.endings[tail] = sorted(own, reverse=True)
        return self.endings[tail]

    def _merge(self, piece: bytes, below: int) -> list[int]:
        """Plain BPE that uses only ranks under ``below``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, a: int, b: int) -> bool:
        """Whether BPE leaves tokens ``a`` and ``b`` side by side.

        Undoes their merges from the last to the first; at no moment may a
        better merge have joined the parts that met at the border.
        """
        if len(self.known_fits) > 4 * REMEMBERED:
            self.known_fits.clear()
        pair, limit = (a, b), _NEVER
        while True:
            if self.ranks.get(self.bytes_of[a] + self.bytes_of[b], _NEVER) < limit:
                self.known_fits[pair] = False
                return False
            if a in self.right and (a > b or b not in self.left):
                limit, a = a, self.right[a]
            elif b in self.left:
                # of equal merges the one further left goes first
                limit, b = b + 1, self.left[b]
            else:
                self.known_fits[pair] = True
                return True


class PrefixTable:
    """The last token of every prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Adds bytes at the end; earlier entries stay as they are."""
        self.piece += more
        self._fill(len(self.piece))

    def _fill(self, stop: int) -> None:
        """Adds the entries of all prefixes of up to ``stop`` bytes."""
        vocabulary, piece, last = self.vocabulary, self.piece, self.last
        endings, usable, known, fits = vocabulary.endings, vocabulary.usable.get, vocabulary.known_fits, vocabulary.fits
        for end in range(len(last) + 1, stop + 1):
            tail = piece[end - 4 : end] if end > 3 else piece[:end]
            for length in endings[tail] if tail in endings else vocabulary.lengths_at(tail):
                if length > end:
                    continue
                token = usable(piece[end - length : end])
                if token is None:
                    continue
                if length == end:
                    break
                pair = last[end - length - 1], token
                if known[pair] if pair in known else fits(*pair):
                    break
            last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Puts ``new`` in place of bytes ``start`` to ``end``.

        Entries are made anew from ``start`` until as many of them as the
        longest token has bytes agree with the old ones; the rest then agrees too.
        """
        rest, old = self.piece[end:], self.last[end:]
        self.piece, self.last = self.piece[:start], self.last[:start]
        self.append(new)
        self.piece += rest
        same = 0
        for i in range(len(rest)):
            self._fill(len(self.last) + 1)
            same = same + 1 if self.last[-1] == old[i] else 0
            if same >= self.vocabulary.longest:
                self.last.extend(old[i + 1 :])
                break

    def tokens(self) -> list[int]:
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.bytes_of[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts and decodes tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self._pieces = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._heads: dict[bytes, list[int]] = {}
        tokens = [self.vocabulary.bytes_of.get(i, b"") for i in range(max(self.vocabulary.bytes_of) + 1)]
        self._lengths = np.array(list(map(len, tokens)))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._joined = np.frombuffer(b"".join(tokens), np.uint8)

    def _packed(self, piece: str) -> bytes:
        packed = self._older.get(piece)
        if packed is None:
            packed = self._new(piece.encode())
        if len(piece) <= REMEMBERED_CHARS:
            if len(self._known) >= REMEMBERED:
                self._known, self._older = {}, self._known
            self._known[piece] = packed
        return packed

    def _new(self, raw: bytes) -> bytes:
        whole = self.vocabulary.ranks.get(raw)
        tokens = [whole] if whole is not None else self._table(raw).tokens()
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _table(self, raw: bytes) -> PrefixTable:
        """The piece's table, grown from that of an earlier piece with the same beginning."""
        table, known = PrefixTable(self.vocabulary), 0
        for cut in HEADS:
            if len(raw) > cut and (last := self._heads.get(raw[:cut])):
                table.piece, table.last, known = raw[:cut], last[:], cut
                break
        table.append(raw[known:])
        if len(self._heads) >= REMEMBERED:
            self._heads.clear()
        for cut in HEADS:
            if known < cut < len(raw):
                self._heads[raw[:cut]] = table.last[:cut]
        return table

    def encode_packed(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        packed = self._packed
        return b"".join([self._known.get(p) or packed(p) for p in self._pieces.findall(text)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode_bytes(self, tokens: np.ndarray) -> bytes:
        lengths = self._lengths[tokens]
        shifts = self._starts[tokens] - (np.cumsum(lengths) - lengths)
        return self._joined[np.repeat(shifts, lengths) + np.arange(lengths.sum())].tobytes()


_encoders: dict[str, Encoder] = {}


def _encoder(content: bytes) -> Encoder:
    """One encoder per process and rank file."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(content))
    return _encoders[key]


def _ranks_content(ranks_path: str | None) -> bytes:
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with its texts' token ids as the last column, ``token_ids``.

    A null text has the tokens of the empty text: none.  Rows that repeat are
    encoded each.  A column named ``token_ids`` is replaced.  ``ranks_path``
    defaults to the multilingual rank file in TOKENIZER_DIR; the driver reads
    it and sends it to the tasks.
    """
    content = docs.sparkSession.sparkContext.broadcast(_ranks_content(ranks_path))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                packed = [encoder.encode_packed(t or "") for t in rows.column("text").to_pylist()]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    kept = docs.drop("token_ids")
    return kept.mapInArrow(ids, kept.select("*", F.array().cast("array<int>").alias("token_ids")).schema)


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of its ids, and digest of the bytes they decode to."""
    content = docs.sparkSession.sparkContext.broadcast(_ranks_content(ranks_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            counts, packed_hex, bytes_hex = [], [], []
            for ids in batch.column("token_ids"):
                values = ids.values.to_numpy()
                counts.append(len(values))
                packed_hex.append(hashlib.sha256(values.astype("<u4").tobytes()).hexdigest())
                bytes_hex.append(hashlib.sha256(encoder.decode_bytes(values)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed_hex, pa.string()), pa.array(bytes_hex, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = encoded(docs.select("doc_id", text_or_empty().alias("text")), ranks_path).select("doc_id", "token_ids")
    return tokens.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return token_digests(table(spark, sf_dir, "documents"))
