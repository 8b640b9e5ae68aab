"""Public tokenizer files as values that jobs send to their tasks.

A tokenizer file is read once where the job starts and travels as a broadcast
string (a few MB whatever the corpus), so executors need no local copy.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# How lower-case vocabularies with word ends split a text; white space (the Unicode property) is dropped.
WORD_END_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|"
    r"[^\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\p{L}\p{N}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=4)
def tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a JSON file's text, once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(spec)


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself where it prints, else as a character from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_level_encoder(spec: str) -> tiktoken.Encoding:
    """The same ids as ``tokenizer(spec)`` for a byte-level BPE file, several times faster.

    Such a vocabulary's ids are its merge ranks, which is all that the faster
    library needs.  Special tokens are taken from the file.
    """
    model, alphabet = json.loads(spec), _byte_alphabet()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in piece): i for piece, i in model["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


# The faster library gives up on runs of about a million white-space characters.
LONG_GAP = regex.compile(r"\s{100000}")


def byte_level_ids(spec: str) -> Callable[[str], np.ndarray]:
    """A function that gives a text's ids as ``tokenizer(spec)`` does, for a byte-level BPE file."""
    fast = byte_level_encoder(spec)

    def encode(value: str) -> np.ndarray:
        if LONG_GAP.search(value):
            return np.array(tokenizer(spec).encode(value, add_special_tokens=False).ids, dtype=np.uint32)
        return fast.encode_to_numpy(value, allowed_special="all")

    return encode


@lru_cache(maxsize=4)
def word_end_counter(spec: str) -> Callable[[str], int]:
    """A function that counts a text's tokens as ``tokenizer(spec)`` does, several times faster.

    For lower-case BPE files that mark the last character of a word with
    ``</w>``.  Written after each word, a space takes the mark's place, and the
    vocabulary becomes plain merge ranks.  A text that may hold a special token
    is left to the tokenizer itself.
    """
    model, alphabet = json.loads(spec), _byte_alphabet()
    special = [t["content"] for t in model["added_tokens"]]
    ranks = {}
    for piece, i in model["model"]["vocab"].items():
        if piece not in special:
            word = piece[:-4] if piece.endswith("</w>") and len(piece) > 4 else piece
            ranks[bytes(alphabet[c] for c in word) + b" " * (word != piece)] = i
    encode = tiktoken.Encoding("word-end", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def count(value: str) -> int:
        if any(s in value for s in special):
            return len(tokenizer(spec).encode(value, add_special_tokens=False))
        # Sigma has one lower-case form here, wherever it stands in a word.
        words = WORD_END_PATTERN.findall(unicodedata.normalize("NFC", value).replace("\u03a3", "\u03c3").lower())
        return len(encode(" ".join(words) + " ")) if words else 0

    return count
