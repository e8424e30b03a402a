"""Token counts without token ids: a byte-pair vocabulary compiled to a counting transducer.

The tokens of a growing text change only near its end, so the number of tokens so far is the output of
a finite-state machine. A state holds what later characters can still change: every unfinished ending
that some vocabulary entry begins with, the token before it, and how many tokens stood there. A
transition reads one character and carries the change of the count. States and transitions are compiled
when a text first needs them and kept for the worker's next texts.

Texts are cut into chunks that the machine reads side by side. Most chunks start where no token can
reach across, so their start state is known, and equal chunks are read once. Chunks inside a long run
without such a place are read from a guessed state. They are then composed in order: from the true state
the machine reads on only until it meets the state that the guess had at the same character, and takes
over the rest of the chunk's map.

Defined cases: a null or empty text has no tokens. Repeated rows are counted each. Input columns besides
`doc_id` and `text` are not read. Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerscope.llm.textscan import BASE, BASE_INVERSE, chunks, mix, powers, text_sizes

SPACE = "▁"
#: A chunk ends where no token can reach across, or after this many characters.
LONGEST = 256
#: Transitions that a worker remembers, about 100 MB; beyond it, it starts anew.
REMEMBERED = 2_000_000
START = 0

_transducers: dict[str, CountingTransducer] = {}


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document: its UTF-8 bytes and its tokens."""
    model = model or default_pieces()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(text_sizes(texts)), pa.array(machine.count(texts.to_pylist()))],
                    ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def transducer(model: str) -> CountingTransducer:
    """This worker's transducer for a model file."""
    if model not in _transducers:
        _transducers[model] = CountingTransducer(model)
    return _transducers[model]


def content(symbols: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the symbols of each chunk."""
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + 1).astype(np.uint64) * powers(BASE, len(symbols)), out=total[1:])
    return mix((total[begin + sizes] - total[begin]) * powers(BASE_INVERSE, len(symbols) + 1)[begin])


class CountingTransducer:
    def __init__(self, model: str):
        pieces = SentencePieceProcessor(model_file=model)
        special = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
        #: Every vocabulary entry and how late it is merged.
        self.rank = {pieces.id_to_piece(i): -pieces.get_score(i) for i in range(pieces.get_piece_size())
                     if not any(is_kind(i) for is_kind in special)}
        self.beginnings = {p[:i] for p in self.rank for i in range(1, len(p))}
        self.neighbours = {p[i:i + 2] for p in self.rank for i in range(len(p) - 1)}
        # Characters outside the vocabulary become one token per byte: four symbols, by their size.
        self.characters = [None] * 4 + [p for p in self.rank if len(p) == 1]
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[0x80:] = 1
        self.symbols[0x800:] = 2
        self.symbols[0x10000:] = 3
        for i, c in enumerate(self.characters[4:], 4):
            self.symbols[ord(c)] = i
        self.space = int(self.symbols[ord(SPACE)])
        self.spaces_join_only_ahead = not any(SPACE in p.lstrip(SPACE) for p in self.rank)
        self.forget()

    def forget(self) -> None:
        start = (("", None, 0),)
        self.states, self.number = [start], {start: START}
        self.known = np.zeros(0, np.int64)
        self.moves = np.zeros((0, 2), np.int32)
        self.fits: dict[tuple[str, str], bool] = {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        texts = [SPACE + t if t else "" for t in texts]
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        whole = "".join(texts).replace(" ", SPACE)
        symbols = self.symbols[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)]
        begin, safe = self.cut(symbols, at)
        sizes = np.diff(np.append(begin, len(symbols)))
        totals = np.zeros(len(begin), np.int64)
        # A chunk that an unsafe one follows must tell where it ends, so both kinds keep their traces.
        linked = ~safe | np.append(~safe[1:], False)
        _, first, which = np.unique(content(symbols, begin, sizes)[~linked], return_index=True, return_inverse=True)
        totals[~linked] = self.run(symbols, begin[~linked][first], sizes[~linked][first])[which]
        if linked.any():
            totals[linked] = self.compose(symbols, begin[linked], sizes[linked], safe[linked])
        total = np.concatenate([[0], np.cumsum(totals)])
        return np.diff(total[np.searchsorted(begin, at)])

    def cut(self, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the chunks start, and which of these places no token can reach across."""
        safe = np.zeros(len(symbols), bool)
        if self.spaces_join_only_ahead:
            safe[1:] = (symbols[1:] == self.space) & (symbols[:-1] != self.space)
        safe[1:] |= (symbols[1:] < 4) | (symbols[:-1] < 4)
        safe[at[:-1][np.diff(at) > 0]] = True
        begin = np.flatnonzero(safe)
        sizes = np.diff(np.append(begin, len(symbols)))
        n = -(-sizes // LONGEST)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(begin, n) + step * LONGEST, step == 0

    def run(self, symbols: np.ndarray, begin: np.ndarray, sizes: np.ndarray, trace: np.ndarray | None = None) -> np.ndarray:
        """Read all chunks side by side from the start state; `trace` takes state and count at each character."""
        order = np.argsort(-sizes, kind="stable")
        place, sizes = begin[order], sizes[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for i in range(sizes[0] if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -i, "left"))
            moves = self.step(state[:n], symbols[place[:n] + i])
            state[:n] = moves[:, 0]
            total[:n] += moves[:, 1]
            if trace is not None:
                trace[order[:n], i, 0], trace[order[:n], i, 1] = state[:n], total[:n]
        found = np.empty(len(order), np.int64)
        found[order] = total
        return found

    def compose(self, symbols: np.ndarray, begin: np.ndarray, sizes: np.ndarray, safe: np.ndarray) -> np.ndarray:
        """Counts of chunks in order, where an unsafe chunk goes on in the state that the one before it reached."""
        trace = np.zeros((len(begin), int(sizes.max()), 2), np.int32)
        totals = self.run(symbols, begin, sizes, trace)
        state = START
        for k, (a, n) in enumerate(zip(begin.tolist(), sizes.tolist())):
            if not safe[k] and state != START:
                count = 0
                for i in range(n):
                    state, change = self.step(np.array([state]), symbols[a + i:a + i + 1])[0].tolist()
                    count += change
                    if state == trace[k, i, 0]:
                        count += int(totals[k] - trace[k, i, 1])
                        break
                else:
                    totals[k] = count
                    continue
                totals[k] = count
            state = int(trace[k, n - 1, 0])
        return totals

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next state and the change of the count, for many states at once."""
        keys = state * len(self.characters) + symbol
        place = np.searchsorted(self.known, keys)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != keys
        else:
            new = np.ones(len(keys), bool)
        if new.any():
            missing = np.unique(keys[new])
            moves = [self.compile(*divmod(k, len(self.characters))) for k in missing.tolist()]
            where = np.searchsorted(self.known, missing)
            self.known = np.insert(self.known, where, missing)
            self.moves = np.insert(self.moves, where, np.array(moves, np.int32), axis=0)
            place = np.searchsorted(self.known, keys)
        return self.moves[place]

    def compile(self, state: int, symbol: int) -> tuple[int, int]:
        """One transition. Exactly one vocabulary entry can be the last token of the longer text."""
        c = self.characters[symbol]
        if c is None:
            return START, symbol + 1
        endings = [(ending + c, before if ending or before is None or before[-1] + c in self.neighbours else None, n)
                   for ending, before, n in self.states[state]]
        last, change = next((e, n + 1) for e, before, n in endings
                            if e in self.rank and (before is None or self.stay_apart(before, e)))
        after = tuple((e, before, n - change) for e, before, n in endings if e in self.beginnings) + (("", last, 0),)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], change

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokens of both texts together are just these two."""
        if (left, right) not in self.fits:
            parts = list(left + right)
            while len(parts) > 1:
                rank, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == np.inf:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.fits[left, right] = parts == [left, right]
        return self.fits[left, right]
