"""Byte-pair encoding of whole texts with a given tokenizer, and decoding back.

Long texts are encoded as a tree. The text is halved down to leaves, which are encoded in parallel
whatever they cut through; then neighbours are joined upwards. At a join a window around the cut is
encoded again, and grows until it agrees with the tokens of both sides at its ends. Byte-pair encodings
are fixed by which tokens may follow each other, so the result is exactly that of the text in one piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: How byte-level tokenizers of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write a printable byte as its own character and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TreeCodec:
    """Encoder and decoder for the byte-level tokenizer that a ``tokenizer.json`` describes."""

    def __init__(self, description: str, leaf_chars: int = 16_384, window: int = 32, threads: int = 2):
        spec = json.loads(description)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("tokenizer", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._lengths = np.zeros(self._encoding.max_token_value + 1, np.int64)
        for token, k in [*ranks.items(), *((t.encode(), k) for t, k in special.items())]:
            self._lengths[k] = len(token)
        # a window always holds a special token that the cut went through
        self.window = max([window, *(len(t.encode()) + 4 for t in special)])
        self.leaf_chars, self.threads = leaf_chars, threads

    def _plain(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        if len(text) <= self.leaf_chars:
            return self._plain(text)
        leaves = [text]
        while len(leaves[0]) > self.leaf_chars:
            leaves = [half for t in leaves for half in (t[: (len(t) + 1) // 2], t[(len(t) + 1) // 2 :])]
        with ThreadPoolExecutor(self.threads) as pool:
            nodes = list(pool.map(self._plain, leaves))
        starts = np.concatenate([[0], np.cumsum([len(t.encode()) for t in leaves])]).tolist()
        raw = text.encode()
        while len(nodes) > 1:
            nodes = [self._joined(raw, starts[2 * k], nodes[2 * k], starts[2 * k + 1], nodes[2 * k + 1]) for k in range(len(nodes) // 2)]
            starts = starts[::2]
        return nodes[0]

    def _joined(self, raw: bytes, left_at: int, left: np.ndarray, right_at: int, right: np.ndarray) -> np.ndarray:
        left_starts = left_at + np.concatenate([[0], np.cumsum(self._lengths[left])])
        right_starts = right_at + np.concatenate([[0], np.cumsum(self._lengths[right])])
        size, sure = self.window, 4
        inside = lambda at: at < len(raw) and raw[at] & 0xC0 == 0x80  # within a character
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i and inside(left_starts[i]):
                i -= 1
            while j < len(right) and inside(right_starts[j]):
                j += 1
            again = self._plain(raw[left_starts[i] : right_starts[j]].decode())
            agrees = i == 0 or np.array_equal(again[:sure], left[i : i + sure])
            if agrees and (j == len(right) or np.array_equal(again[-sure:], right[j - sure : j])):
                return np.concatenate([left[:i], again, right[j:]])
            size *= 2

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode all texts whole: ``doc_id``, ``n_tokens``, ``ids`` and, if asked for, the text decoded from them.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. ``tokenizer`` is the path of a
    ``tokenizer.json`` on the driver. Strings of special tokens in a text become those tokens. A null text
    counts as empty. Repeated rows are encoded each; other columns are ignored.
    """
    with open(tokenizer or tokenizer_file(), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(shared.value)
        for batch in slices(batches):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
            if decoded:
                columns.append(pa.array([codec.decode(x) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's tokens and of the text decoded from them."""
    coded = encode_documents(read_table(spark, root, "documents"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
