"""Byte-level BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that occur inside no token of the vocabulary always
end up in different tokens. Texts are cut at such places and the fragments
encoded one by one. Fragments are short and recur all over a corpus, so most
of them are looked up instead of encoded."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.session import ship_package

#: Fragments whose tokens a worker remembers; when full, it starts afresh.
REMEMBERED = 400_000
ODD_SPACE = re.compile(r"[^\S\x00-\x7f]")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters stand for themselves, the other bytes, in
    order, have the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one byte-level BPE tokenizer definition, as
    the text of its JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = added
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        # Within fragments the strings of added tokens are ordinary text.
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.bytes_of = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        inside = np.zeros((256, 256), dtype=bool)
        for token, i in vocabulary.items():
            self.bytes_of[i] = raw = bytes(alphabet[c] for c in token)
            for left, right in zip(raw, raw[1:]):
                inside[left, right] = True
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        # Before the merges, a pattern splits a text into words, numbers and
        # so on. It looks ahead only at the end of white space and treats an
        # apostrophe specially only at a fragment's start. Cuts there, or
        # within a character, could change how the pattern splits.
        forced = ~inside
        forced[[*range(0x09, 0x0E), *range(0x1C, 0x21)], :] = False
        forced[:, ord("'")] = False
        forced[:, 0x80:0xC0] = False
        self.forced = forced.ravel()
        # A text with white space beyond ASCII is cut after ASCII only.
        forced_ascii = forced.copy()
        forced_ascii[0x80:, :] = False
        self.forced_ascii = forced_ascii.ravel()
        self.known: dict[bytes, bytes] = {}
        self.merges = self.tokenizer.model
        self.characters = {b: c for c, b in alphabet.items()}

    def fragments(self, text: str) -> list[bytes]:
        raw = text.encode()
        data = np.frombuffer(raw, dtype=np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        forced = self.forced_ascii if ODD_SPACE.search(text) else self.forced
        cuts = [0, *(np.flatnonzero(forced[pairs]) + 1).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if text.removeprefix(" ").isalpha():  # one word, which needs no splitting
            ids = [t.id for t in self.merges.tokenize(fragment.decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def _ordinary(self, text: str) -> bytes:
        if not text:
            return b""
        fragments, known = self.fragments(text), self.known
        try:
            return b"".join([known[f] for f in fragments])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            missing = [f for f in set(fragments) if f not in known]
            known.update(zip(missing, map(self._fragment, missing)))
            return b"".join([known[f] for f in fragments])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of ``text``; none for a null text. The strings of added
        tokens become those tokens."""
        ids, at, text = [], 0, text or ""
        for m in self.added_pattern.finditer(text):
            ids += [self._ordinary(text[at:m.start()]), array("i", [self.added[m[0]]]).tobytes()]
            at = m.end()
        ids.append(self._ordinary(text[at:]))
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, those of added tokens included; bytes that form
        no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.array([], dtype=np.int32)]))


class BytePairCoder:
    """Column functions for one tokenizer. The definition is a file of a few
    MB, read once by the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        ship_package(spark)
        with open(tokenizer_path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column as an array; empty for null."""
        definition = self.definition

        @F.arrow_udf("array<int>")
        def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(definition.value)
            for batch in texts:
                yield _id_lists([codec.encode(t.as_py()) for t in batch])

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """Text of a column of token id arrays; empty for null."""
        definition = self.definition

        @F.pandas_udf("string")
        def text(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(definition.value)
            for batch in arrays:
                yield pd.Series(["" if a is None else codec.decode(a) for a in batch], dtype=object)

        return text(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of a text column, and the ``text`` decoded from them. Ids
        pass to Spark only, so a row's tokens are never Python objects all at
        once."""
        definition = self.definition

        @F.arrow_udf("struct<ids:array<int>,text:string>")
        def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(definition.value)
            for batch in texts:
                ids = [codec.encode(t.as_py()) for t in batch]
                decoded = pa.array((codec.decode(i) for i in ids), type=pa.string(), size=len(ids))
                yield pa.StructArray.from_arrays([_id_lists(ids), decoded], names=["ids", "text"])

        return both(text)
