"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Byte-level BPE never merges across the boundary before a space that stands between
two non-space characters, and texts repeat their words.  So each distinct word of a
batch is encoded once, and a text's ids are put together from a table of words.

Ids travel as binary columns of little-endian unsigned 32-bit integers, so that
Spark's own functions can count, hash and store them.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from .words import in_parts, text_slices

#: How texts are split before merging; the pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space between other white space may belong to a longer run, so such a text is encoded whole.
_RUN = re.compile(r"\s \s")

#: Words in the table before a new one is begun, which takes over what is used again.
_TABLE_WORDS = 260_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _from_ranks(blob: bytes) -> Tokenizer:
    """A tokenizer that merges as the ranks say: always the pair whose union ranks lowest."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, blob.splitlines()) if token}
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        halves = ((token[:i], token[i:]) for i in range(1, len(token)))
        pairs = sorted((ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks)
        merges += [(spell(a), spell(b)) for _, _, a, b in pairs]
    tokenizer = Tokenizer(models.BPE(vocab={spell(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def _gather(data: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Pieces of ``data``, which has pieces of the given ``sizes`` in a row, in the order of ``places``."""
    starts, long = (np.cumsum(sizes) - sizes)[places], sizes[places]
    return data[np.repeat(starts - (np.cumsum(long) - long), long) + np.arange(long.sum())]


class Bpe:
    """A vocabulary file's tokenizer with its table of words, and the bytes of each id."""

    def __init__(self, blob: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(blob.decode()) if blob.lstrip()[:1] == b"{" else _from_ranks(blob)
        self.tokenizer.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word with the space before it.

        Words after a space do not merge with what stands before it.  They are encoded as
        one text, which is faster, and its ids are cut at the spaces.
        """
        plain = [w for w in words if w and not w[0].isspace()]
        text = " " + " ".join(plain)
        ids = self._ids([text])[0]
        ends = np.append(np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)[1:], len(text.encode()))
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[np.frombuffer(ids, "<u4")]), ends) + 4).tolist()
        found = {w: ids[a:b] for w, a, b in zip(plain, [0, *cuts], cuts)}
        others = [w for w in words if w not in found]
        found.update(zip(others, self._ids([" " + w for w in others])))
        return found

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each whole text; a null text counts as empty."""
        return [ids for part in text_slices(texts, 2_000_000) for ids in self._encode([t or "" for t in texts[part]])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > _TABLE_WORDS:
            self.words, self.older = {}, self.words
        words, older = self.words, self.older
        # The first word of a text has no space before it.
        whole = [_RUN.search(text) is not None for text in texts]
        first = self._ids([text if run else text.split(" ", 1)[0] for text, run in zip(texts, whole)])
        split = pc.split_pattern(pa.array(["" if run else text for text, run in zip(texts, whole)], pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in known if w not in words]
        words.update({w: older[w] for w in missing if w in older})
        words.update(self._word_ids([w for w in missing if w not in words]))

        table = [*map(words.__getitem__, known), *first]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        edges, place = split.offsets.to_numpy(), coded.indices.to_numpy().copy()
        place[edges[:-1]] = np.arange(len(known), len(table))
        ids = _gather(np.frombuffer(b"".join(table), "<u4"), sizes, place).tobytes()
        ends = 4 * np.append(0, np.cumsum(sizes[place]))[edges]
        return [ids[a:b] for a, b in itertools.pairwise(ends.tolist())]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for, whether or not they end between two characters."""
        return _gather(self.bytes, self.sizes, np.frombuffer(ids, "<u4")).tobytes()

    def character_starts(self, ids: bytes) -> np.ndarray:
        """For each id, the index of the character in which its first byte lies."""
        numbers = np.frombuffer(ids, "<u4")
        sizes = self.sizes[numbers]
        opens = (np.frombuffer(self.decode(ids), np.uint8) & 0xC0) != 0x80
        return np.cumsum(opens)[np.cumsum(sizes) - sizes] - 1 if len(numbers) else np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def bpe(blob: bytes) -> Bpe:
    """One tokenizer for each vocabulary and Python process."""
    return Bpe(blob)


def read_vocabulary(path: str) -> bytes:
    """A ``tokenizers`` JSON file or a file of ranks, read here so that executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: str | Column, vocabulary: bytes) -> Column:
    """The ids of each whole text as binary; null and empty texts have none."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([ids for part in in_parts(texts) for ids in bpe(vocabulary).encode(part)], pa.binary())

    return encoded(text)


def decode(ids: str | Column, vocabulary: bytes) -> Column:
    """The bytes that ids stand for.  Cast to string only what ends on whole characters."""

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([x if x is None else bpe(vocabulary).decode(x) for part in in_parts(column) for x in part], pa.binary())

    return decoded(ids)


def character_starts(ids: str | Column, vocabulary: bytes) -> Column:
    """Where in the text each id begins, in characters: ids that split a character share its index."""

    @F.arrow_udf("array<long>")
    def starts(column: pa.Array) -> pa.Array:
        return pa.array([x if x is None else bpe(vocabulary).character_starts(x) for part in in_parts(column) for x in part], pa.list_(pa.int64()))

    return starts(ids)
