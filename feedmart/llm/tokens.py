"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A split whose tokens never hold white space, so that the texts between spaces have tokens of their own.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: What such a vocabulary may do to a text before it is split.
PLAIN_NORMALIZERS = {"NFC", "Replace", "Lowercase"}
#: Words whose number of tokens a process remembers, at most, and the longest that it does.
KNOWN_WORDS, KNOWN_LENGTH = 1 << 20, 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Turns a text into token ids, as the vocabulary file at ``path`` defines them.

    Byte-level vocabularies whose ids follow their merge order are run by tiktoken, which gives the
    same ids several times faster; any other file is run by the tokenizers library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.path = path
        self.by_ranks = self._ranks(spec)
        self.by_words = self._splits_at_spaces(spec)
        self.known: dict[str, int] = {"": 0}

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @staticmethod
    def _splits_at_spaces(spec: dict) -> bool:
        """Whether a text has the tokens of the parts between its spaces, one after the other."""
        before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
        steps = before.get("pretokenizers") or [{}]
        replaced = [n for n in normal.get("normalizers", []) if n["type"] == "Replace"]
        return (steps[0].get("pattern") == {"Regex": WORD_SPLIT} and steps[0]["behavior"] == "Removed"
                and steps[0]["invert"] and all(s["type"] == "ByteLevel" and not s["add_prefix_space"] for s in steps[1:])
                and {n["type"] for n in normal.get("normalizers", [])} <= PLAIN_NORMALIZERS
                and all(n["pattern"] == {"Regex": r"\s+"} and n["content"] == " " for n in replaced)
                and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                            for t in spec.get("added_tokens", [])))

    @staticmethod
    def _ranks(spec: dict) -> tiktoken.Encoding | None:
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or before.get("type") != "ByteLevel" or spec.get("normalizer") \
                or before.get("add_prefix_space") or not before.get("use_regex", True):
            return None
        vocab = model["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
        return tiktoken.Encoding(os.path.basename(model["type"]), pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens=added)

    def ids(self, text: str) -> np.ndarray:
        if self.by_ranks is not None:
            try:
                return self.by_ranks.encode_to_numpy(text, allowed_special="all", disallowed_special=())
            except ValueError:
                pass  # Its pattern gives up on very long runs of white space.
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def count(self, text: str) -> int:
        """The number of token ids of a text. Where words have tokens of their own, each is split up once."""
        if self.by_ranks is not None or not self.by_words:
            return len(self.ids(text))
        words = text.split(" ")
        new = list({w for w in words if w not in self.known})
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known = {"": 0}
                return self.count(text)
            found = self.library.encode_batch_fast(new, add_special_tokens=False)
            counts = dict(zip(new, map(len, found)))
            self.known.update((w, n) for w, n in counts.items() if len(w) <= KNOWN_LENGTH)
            return sum(counts[w] if w in counts else self.known[w] for w in words)
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python process."""
    return Encoder(path)
