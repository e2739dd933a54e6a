"""Byte-pair encoding and decoding with forced boundaries.

A token of the vocabulary is a run of bytes.  If two neighbouring bytes never
stand side by side inside any token, no merge can ever join them, so a word is
certain to be cut there.  The fragments between such cuts are encoded on their
own and their ids concatenated; the result equals encoding the whole word.

Words repeat far more often than texts, so every Python process keeps a bounded
table of what it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from slicecopy.llm.text import with_columns

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"

#: How the vocabulary file cuts small ASCII letters into words; the line feed keeps runs apart.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+|\n")

#: Runs of characters that a Python process remembers with their ids: about 100 MB.
REMEMBERED_RUNS = 400_000

#: Distance between the symbol of a byte and that of the same byte at a word's end.
AT_END = 512

#: Symbols encoded by one call at least, unless fewer are left.
CALL_SYMBOLS = 4096


def default_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow, in order,
    from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def as_symbols(token: str) -> str:
    """A token with its word-end mark folded into its last character."""
    body = token.removesuffix(WORD_END)
    return token if body == token or not body else body[:-1] + chr(ord(body[-1]) + AT_END)


class Vocabulary:
    """A byte-pair vocabulary with word ends, and the byte pairs that its tokens join."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.ends = np.zeros(max(self.tokens) + 1, bool)
        self.ends[[i for i, t in self.tokens.items() if t.endswith(WORD_END)]] = True
        symbols = {as_symbols(t): i for t, i in model["vocab"].items()}
        self._model = BPE(vocab=symbols, merges=[(as_symbols(a), as_symbols(b)) for a, b in merges])
        self._joined = np.zeros((2 * AT_END, 2 * AT_END), bool)
        for token in symbols:
            for a, b in zip(token, token[1:]):
                self._joined[ord(a), ord(b)] = True
        self._letters = byte_alphabet()
        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def at_end(self, letters: str) -> str:
        """A word in the vocabulary's alphabet, its last letter marked as the word's end."""
        return letters[:-1] + chr(ord(letters[-1]) + AT_END)

    def ascii_words(self, runs: list[str]) -> list[str]:
        """The words of each run in the vocabulary's alphabet; a line feed ends each run."""
        alphabet = self._letters
        found = WORD.findall("\n".join(runs).lower() + "\n")
        return [
            w if w == "\n" else self.at_end(w if w.isprintable() else "".join([alphabet[b] for b in w.encode()])) for w in found
        ]

    def other_words(self, runs: list[str]) -> list[str]:
        """As :meth:`ascii_words`, for any characters.

        Which characters are letters, and what their small forms are, depends on
        the Unicode version; so the vocabulary file's own rules apply here.
        """
        normal, cut = self._normalizer.normalize_str, self._pre_tokenizer.pre_tokenize_str
        return [w for run in runs for w in (*[self.at_end(letters) for letters, _ in cut(normal(run))], "\n")]

    def encode_symbols(self, symbols: str) -> np.ndarray:
        """Cut where no token joins two neighbours, encode the fragments apart, concatenate.

        Neighbouring short fragments share a call; no merge can cross from one to the next.
        """
        codes = np.frombuffer(symbols.encode("utf-32-le"), "<u4")
        cuts = np.flatnonzero(~self._joined[codes[:-1], codes[1:]]) + 1
        ids, begin = [], 0
        while begin < len(symbols):
            k = np.searchsorted(cuts, begin + CALL_SYMBOLS)
            end = int(cuts[k]) if k < len(cuts) else len(symbols)
            ids += [t.id for t in self._model.tokenize(symbols[begin:end])]
            begin = end
        return np.array(ids, "<u4")

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of runs of characters without blanks or line feeds, each of which may hold several words."""
        words = self.ascii_words(runs) if all(map(str.isascii, runs)) else self.other_words(runs)
        breaks = np.array([w == "\n" for w in words])
        ids = self.encode_symbols("".join([w for w in words if w != "\n"]))
        # Where each word's ids end, and from that where each run's do.
        word_ends = np.r_[0, np.flatnonzero(self.ends[ids]) + 1]
        ends = word_ends[np.cumsum(~breaks)[breaks]].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def encode_special(self, run: str) -> bytes:
        """As :meth:`encode_runs`, for a run in which special tokens may be written out."""
        parts = [p for p in self._special.split(run) if p]
        return b"".join(
            np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.encode_runs([p])[0] for p in parts
        )


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python process."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def known_runs(path: str) -> dict[str, bytes]:
    """Runs that this Python process remembers, with their ids as little-endian unsigned 32-bit numbers."""
    return {}


def encode_bytes(texts: list[str | None], path: str) -> list[bytes]:
    """Ids of each text, as little-endian unsigned 32-bit numbers; NULL counts as empty.

    No word spans a blank, so a text's ids are those of its runs between blanks.
    Frequent runs come early: a full table keeps what it has.
    """
    vocab, known = vocabulary(path), known_runs(path)
    split = [(t or "").replace("\n", " ").split(" ") for t in texts]
    new = list(set(chain.from_iterable(split)).difference(known))
    special = [r for r in new if "<|" in r]
    found = {r: vocab.encode_special(r) for r in special}
    plain = [r for r in new if r not in found]
    for same in ([r for r in plain if r.isascii()], [r for r in plain if not r.isascii()]):
        found |= zip(same, vocab.encode_runs(same))
    known.update(found)
    out = [b"".join(map(known.__getitem__, runs)) for runs in split]
    if len(known) > REMEMBERED_RUNS:
        for run in found:
            del known[run]
    return out


def encode(texts: list[str | None], path: str) -> list[np.ndarray]:
    """Token ids of each text."""
    return [np.frombuffer(ids, "<u4") for ids in encode_bytes(texts, path)]


def decode(ids: list[int] | np.ndarray, path: str) -> str:
    """The tokens of the ids, joined by blanks: the vocabulary names no other decoder."""
    tokens = vocabulary(path).tokens
    return " ".join([tokens[i] for i in np.asarray(ids, int).tolist() if i in tokens])


def add_token_ids(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text as array<int>; NULL counts as empty."""

    def encoded(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([a.astype("i4") for a in encode(batch.column(text).to_pylist(), path)], pa.list_(pa.int32()))]

    return with_columns(docs, encoded, {ids: "array<int>"})


def add_decoded_text(docs: DataFrame, path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text that each id list decodes to; NULL counts as no ids."""

    def texts(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([decode(x or [], path) for x in batch.column(ids).to_pylist()], pa.string())]

    return with_columns(docs, texts, {decoded: "string"})


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: SHA-256 of the decimal
    ids joined by a blank, and of the decoded text in UTF-8.  NULL texts count
    as empty; every input row gives one row, repeated or not.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = [str(i) for i in range(max(vocabulary(path).tokens) + 1)]
        for batch in batches:
            counts, id_hashes, text_hashes = [], [], []
            for text in batch.column(1):
                ids = encode([text.as_py()], path)[0]
                counts.append(len(ids))
                id_hashes.append(hashlib.sha256(" ".join(map(decimals.__getitem__, ids.tolist())).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decode(ids, path).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
