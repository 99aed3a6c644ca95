"""Count tokens by dynamic programming over a trie of pre-tokens, without materializing ids."""

import struct
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flatlens.llm.arrays import segment_sums
from flatlens.llm.frames import map_texts, broadcast_with_code
from flatlens.llm.pieces import START, PieceModel
from flatlens.llm.word_cache import WordCache

TRIE_NODES = 250_000


def count_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each full text, replacing same-named columns.

    ``n_tokens`` matches the number of ids that encoding produces, including ties and byte fallback.
    Null and empty texts count as 0. Rows are processed independently with no shuffle, so duplicates
    are preserved and empty input gives empty output. Even a very long text is processed by a single
    task, whose memory usage grows with the text length.
    """
    broadcast = broadcast_with_code(
        docs.sparkSession, (model, WordCache(ScoreTrie(model).counts))
    )

    def count_batch(texts: pa.Array) -> dict:
        piece_model, count_cache = broadcast.value
        pre_tokens, text_offsets = piece_model.pre_tokens(texts)
        counts, _ = count_cache.values(pre_tokens, "<i4")
        return {
            "n_pre_tokens": np.diff(text_offsets),
            "n_tokens": segment_sums(counts, text_offsets, np.int64),
        }

    return map_texts(
        docs, text_col, count_batch, "n_pre_tokens bigint, n_tokens bigint"
    )


def token_totals(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``count_tokens`` output into document count, total and max tokens per group."""
    return counts_df.groupBy(*by).agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


class ScoreTrie:
    """A trie of pre-tokens. Each node holds the forward score and token count of its prefix.

    These values depend only on the prefix, so an insert computes them only for new nodes. A
    pre-token's count is stored at its terminal node.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.children: dict[tuple[int, str], int] = {}
        self.cells = [START]

    def counts(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Insert pre-tokens and return each token count packed as a 32-bit integer."""
        return [
            struct.pack("<i", self.insert(pre_token.decode()))
            for pre_token in pre_tokens
        ]

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count, clearing the trie first if it is full."""
        if len(self.cells) > TRIE_NODES:
            self.children, self.cells = {}, [START]
        children, cells = self.children, self.cells
        node, path = 0, [START]
        for character in pre_token:
            if (child := children.get((node, character))) is None:
                break
            node = child
            path.append(cells[node])
        prefix_length = len(path) - 1
        cell_batches = self.model.walk(path, pre_token[prefix_length:])
        # For an extremely long pre-token, only the first batch is worth caching for reuse.
        for character, cell in zip(pre_token[prefix_length:], next(cell_batches, ())):
            children[node, character] = len(cells)
            node = len(cells)
            cells.append(cell)
        deque(cell_batches, maxlen=0)
        return path[-1][-1]
