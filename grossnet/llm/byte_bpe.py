"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern and each piece is merged on its own.
A segment tree over the piece's byte positions holds the leftmost lowest pair
rank; a merge updates the merged token's and its left neighbour's pair in
logarithmic time, so a piece of n bytes costs O(n log n) whatever its content.
Encodings of short pieces are remembered per task in a table of bounded size.

Null and empty texts have no tokens.  Every other column is kept; columns named
like a result column are replaced.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.common import read_corpus_table, value_function

# split pattern of the byte_bpe_50k vocabulary
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
NO_PAIR = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << max(n - 1, 1).bit_length()
    end = list(range(1, n + 1)) + [n]          # end of the token that starts at i
    before = list(range(-1, n))                # start of the token left of the one at i
    tree = [NO_PAIR] * (2 * size)

    def pair_key(i: int) -> int:
        j = end[i]
        rank = ranks.get(piece[i:end[j]]) if j < n else None
        return NO_PAIR if rank is None else rank * size + i

    def update(i: int, key: int) -> None:
        node = size + i
        tree[node] = key
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                break
            tree[node] = low

    for i in range(n - 1):
        tree[size + i] = pair_key(i)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != NO_PAIR:
        i = tree[1] % size
        gone = end[i]
        end[i] = end[gone]
        before[end[gone]] = i
        update(gone, NO_PAIR)
        update(i, pair_key(i))
        if before[i] >= 0:
            update(before[i], pair_key(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class PieceTable(dict):
    """Packed ids (little-endian unsigned 32-bit) per piece."""

    LIMIT = 500_000
    LONGEST = 64

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = packed
        return packed


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (ids packed as little-endian unsigned 32-bit integers) and
    ``decoded`` (the bytes those ids stand for).  The vocabulary, fixed in size by
    its file, is broadcast."""
    ranks = df.sparkSession.sparkContext.broadcast(load_ranks(rank_file))

    def make():
        pieces, split = PieceTable(ranks.value), regex.compile(pattern).findall
        tokens = {i: token for token, i in ranks.value.items()}

        def both_ways(text):
            ids = b"".join(map(pieces.__getitem__, split(text or "")))
            return ids, b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

        return both_ways

    coded = value_function(make, "token_ids binary, decoded binary")(F.col(text_col))
    kept = [c for c in df.columns if c not in ("token_ids", "decoded", "_coded")]
    return df.withColumn("_coded", coded).select(*kept, "_coded.token_ids", "_coded.decoded")


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return token_digests(encode_texts(documents, os.path.join(folder, RANK_FILE)))
