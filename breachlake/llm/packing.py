"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups of bounded size. Each group is packed on its own by
first-fit decreasing: pieces go, longest first, into the first sequence with room, which a
tournament tree over the sequences' free room finds in logarithmic time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 2048
END_ID = 0
#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as a tiktoken encoding, which gives the same ids much faster.

    As in the tokenizers library, the string of a special token in a text gives that token.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The file writes each byte as one printable character: itself, or the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset in that bin; every length is 1 to capacity."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _pack_group(tokenizer: str, capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack(group: pa.Table) -> pa.Table:
        encode = partial(load_tokenizer(tokenizer).encode, allowed_special="all")
        doc, start, length, total, ids = [], [], [], [], []
        for row, text in enumerate(group.column("text")):
            tokens = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
            for at in range(0, len(tokens), capacity):
                piece = tokens[at : at + capacity]
                doc.append(row)
                start.append(at)
                length.append(len(piece))
                total.append(len(tokens))
                ids.append(piece.tobytes())
        bins, offsets = first_fit_decreasing(np.array(length), capacity)
        number = group.column("group")[0].as_py()
        return pa.table(
            {
                "doc_id": group.column("doc_id").take(pa.array(doc)),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "token_ids": pa.array(ids, pa.binary()),
                "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array((number << 32) + bins),
                "offset": pa.array(offsets),
            }
        )

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row per piece.

    Each document is its token ids followed by an end id; a null or empty text is the end id
    alone. Documents longer than a sequence are cut into full sequences and a rest. token_ids
    holds a piece's ids as little-endian 32-bit integers, offset its place in the sequence.
    Groups are drawn by row, not by id, so repeated or missing ids don't gather in one group.
    """
    groups = max(1, -(-docs.count() // group_documents))
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text", drawn.alias("group")).groupBy("group").applyInArrow(_pack_group(tokenizer, capacity), schema)
