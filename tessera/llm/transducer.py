"""Byte-level byte-pair encoding as a finite-state transducer, and decoding of its tokens as a stream.

A sequence of tokens is the encoding of its text exactly if no merge would cross the border of any two neighbours.
So the vocabulary's merges are compiled into a test of two neighbours and a tree of the tokens' bytes. A transducer
reads the text byte by byte and follows every token that may still be under way, with the token before it. Its
states are made deterministic when they are first reached and kept for later text. For each byte it gives the token
that ends there if the text does. Tokens are emitted once all that is under way agrees on them, so a long run of
text without a break needs no more memory than a short one.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import SPLIT_PATTERN
from tessera.llm.words import slices
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: States, tested pairs of tokens and encoded words that are kept at most; others are made again when needed. All of it
#: takes some 400 MB of a worker.
MAX_STATES, MAX_PAIRS, MAX_WORDS = 1 << 18, 1 << 19, 1 << 19


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token in base 64 and its rank on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _State(dict):
    """What may be under way after some bytes; maps the next byte to the next state and the token that ends with it.

    ``paths`` holds the token before and the node reached in the tree of tokens, longest first. Steps are worked
    out when they are first taken.
    """

    __slots__ = ("paths", "machine")

    def __init__(self, paths: tuple, machine: MergeTransducer):
        self.paths, self.machine = paths, machine

    def __missing__(self, byte: int) -> tuple[_State, int]:
        self[byte] = step = self.machine.step(self.paths, byte)
        return step


class MergeTransducer:
    """Encoder for a vocabulary of bytes with ranks, in which the pair of the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, lookahead: int = 1_024):
        self._ranks, self._lookahead = ranks, lookahead
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._length = {rank: len(token) for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        below: dict[int, int] = {}  # node * 256 + byte: the next node of the tree; the root is 0
        token_at, inner, self._depth = {}, set(), [0]
        for token, rank in ranks.items():
            at = 0
            for byte in token:
                inner.add(at)
                if at * 256 + byte not in below:
                    below[at * 256 + byte] = len(self._depth)
                    self._depth.append(self._depth[at] + 1)
                at = below[at * 256 + byte]
            token_at[at] = rank
        #: node * 256 + byte: the next node (0 if it ends every token) and the token that ends there (-1 if none)
        self._branch = {k: (node if node in inner else 0, token_at.get(node, -1)) for k, node in below.items()}
        self._fits: dict[int, bool] = {}  # by the left token * 2^32 + the right one
        self._word = lru_cache(MAX_WORDS)(self._encoded)
        self._states: dict[tuple, _State] = {}
        self._forget()

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()  # states name each other; apart, they are freed at once
        self._states.clear()
        self._start = _State(((-1, 0),), self)

    def _merged(self, text: bytes) -> list[bytes]:
        """The merges done one after the other; only ever used for one or two tokens."""
        parts, rank, none = [text[k : k + 1] for k in range(len(text))], self._ranks.get, 1 << 62
        while len(parts) > 1:
            ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merges keep the two tokens apart and whole; ``left`` is -1 at the start of a text."""
        pair = [self._bytes[t] for t in (left, right) if t >= 0]
        if len(self._fits) >= MAX_PAIRS:
            self._fits.clear()
        self._fits[left << 32 | right] = fits = self._merged(b"".join(pair)) == pair
        return fits

    def step(self, paths: tuple, byte: int) -> tuple[_State, int]:
        """The state after one more byte, and the token that ends with it."""
        below, ends, branch = [], -1, self._branch
        for before, node in paths:
            found = branch.get(node << 8 | byte)
            if found is None:
                continue
            node, token = found
            if node:
                below.append((before, node))
            if ends < 0 <= token:
                fits = self._fits.get(before << 32 | token)
                if self._may_follow(before, token) if fits is None else fits:
                    ends = token
        if ends < 0:
            raise ValueError(f"no token holds the byte {byte}")
        key = (*below, (ends, 0))
        state = self._states.get(key)
        if state is None:
            if len(self._states) >= MAX_STATES:
                self._forget()
            state = self._states[key] = _State(key, self)
        return state, ends

    def _encoded(self, word: str) -> list[int]:
        raw = word.encode()
        if raw in self._ranks:  # also tokens that merges never form
            return [self._ranks[raw]]
        state, ends, out = self._start, [], []
        for at in range(0, len(raw), self._lookahead):
            for byte in raw[at : at + self._lookahead]:
                state, token = state[byte]
                ends.append(token)
            if at + self._lookahead < len(raw):
                out += self._agreed(ends, state)
        return out + self._back(ends, len(ends))

    def _back(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to a byte, found from the last one back."""
        out = []
        while at > 0:
            out.append(ends[at - 1])
            at -= self._length[ends[at - 1]]
        out.reverse()
        return out

    def _agreed(self, ends: list[int], state: _State) -> list[int]:
        """Take from ``ends`` the tokens on which all that is under way agrees, and return them."""
        starts = [len(ends) - self._depth[node] for _, node in state.paths]
        every = [self._back(ends, at) for at in starts]
        out = os.path.commonprefix(every)
        del ends[: sum(self._length[t] for t in out)]
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text, each match of the split pattern by itself."""
        out: list[int] = []
        for word in self._split(text):
            out += self._word(word) if len(word) < 64 else self._encoded(word)
        return out

    def decode(self, ids: Iterable[int], size: int = 4_096) -> Iterator[str]:
        """The text of a stream of ids, in parts that hold whole characters.

        A UTF-8 state machine keeps the first bytes of a character until the others arrive. Bytes that are no
        UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        part: list[bytes] = []
        for token in ids:
            part.append(self._bytes[token])
            if len(part) == size:
                yield machine.decode(b"".join(part))
                part = []
        yield machine.decode(b"".join(part), True)


@lru_cache(1)
def _shared_machine(ranks: bytes) -> MergeTransducer:
    """One transducer for all tasks of a worker, so that later tasks find the states of earlier ones."""
    return MergeTransducer(read_ranks(ranks.splitlines()))


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode all texts whole: ``doc_id``, ``n_tokens``, ``ids`` and, if asked for, the text decoded from them.

    ``ranks`` is the path of a ``.tiktoken`` file on the driver. Strings of special tokens are ordinary text. A null
    text counts as empty. Repeated rows are encoded each; other columns are ignored.
    """
    with open(ranks or ranks_file(), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _shared_machine(shared.value)
        gc.disable()  # it would search the many states again and again, although they are freed without it
        try:
            for batch in slices(batches):
                ids = [machine.encode(t or "") for t in batch.column("text").to_pylist()]
                columns = [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array(["".join(machine.decode(x)) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])
        finally:
            gc.enable()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>" + ", decoded string" * decoded)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's tokens and of the text decoded from them."""
    coded = encode_documents(read_table(spark, root, "documents"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
