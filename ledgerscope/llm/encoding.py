"""Token ids of whole texts, by a vocabulary file of the tokenizers library.

The vocabularies used here drop white space, so the ids of a text are those of its space-separated
words in turn. A worker therefore encodes each distinct word once and looks the others up.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerscope.llm.textscan import Words

#: Appended to every document.
END_ID = 1
#: Distinct words that a worker remembers, about 100 MB; beyond it, it starts anew.
REMEMBERED = 2_000_000
#: Words of Latin letters alone, which no rule of the vocabulary's text preparation splits.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_encoders: dict[str, WordEncoder] = {}


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with END_ID at its end, and where each text starts."""
        words = self.words(texts)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self.learn(distinct[new], words, first[new])
            place = np.searchsorted(self.known, distinct)
        word = place[which]
        sizes = np.diff(self.at)[word]
        # One more id per text: its end.
        n = np.zeros(len(words.counts) + 1, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        n[1:] = total[words.word_at[1:]] + np.arange(1, len(n))
        out = np.full(n[-1], END_ID, np.uint32)
        body = np.ones(n[-1], bool)
        body[n[1:] - 1] = False
        out[body] = self.ids[np.arange(total[-1]) + np.repeat(self.at[word] - total[:-1], sizes)]
        return out, n

    @staticmethod
    def words(texts: pa.Array) -> Words:
        """Lower-cased words, with a comma or full stop after an ASCII letter as a word of its own."""
        words = Words(texts)
        if b"<|" not in words.data.tobytes():  # special tokens are told by their case
            words.data = LOWER[words.data]
        if len(words):
            mark, letter = words.data[words.ends - 1], LOWER[words.data[words.ends - 2]]
            at = np.flatnonzero(((mark == 0x2C) | (mark == 0x2E)) & (words.ends - words.starts > 1)
                                & (letter >= 0x61) & (letter <= 0x7A))
            words.starts = np.insert(words.starts, at + 1, words.ends[at] - 1)
            words.ends = np.insert(words.ends, at, words.ends[at] - 1)
            words.word_at = np.searchsorted(words.starts, words.text_at)
        return words

    def learn(self, hashes: np.ndarray, words: Words, which: np.ndarray) -> None:
        data = words.data.tobytes()
        found = self.word_ids([data[a:b].decode() for a, b in zip(words.starts[which], words.ends[which])])
        sizes = np.concatenate([np.diff(self.at), np.fromiter(map(len, found), np.int64, len(found))])
        starts = np.cumsum(sizes) - sizes
        ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, sizes, starts = known[order], sizes[order], starts[order]
        self.at = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = ids[np.arange(self.at[-1]) + np.repeat(starts - self.at[:-1], sizes)]

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Plain words go to the vocabulary's merge model at once, which is faster and gives the same ids."""
        tokenize = self.tokenizer.model.tokenize
        found = [tokenize(w.lower() if w.isascii() else BYTES.pre_tokenize_str(w.lower())[0][0])
                 if PLAIN.fullmatch(w) else None for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, x in zip(words, found) if x is None],
                                                       add_special_tokens=False))
        return [next(others).ids if x is None else [t.id for t in x] for x in found]
