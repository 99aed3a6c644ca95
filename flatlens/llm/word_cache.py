"""A per-task cache that avoids tokenizing the same word repeatedly."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlens.llm.arrays import distinct, flatten_bytes

CACHE_BYTES = 48 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches the result of ``compute`` per word. When full, evicts all but the current batch.

    Entries are stored as Arrow columns, which use a quarter of the memory of a dict.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]]):
        self.compute = compute
        self.known = pa.schema(
            dict.fromkeys(["word", "result"], pa.binary())
        ).empty_table()

    def values(self, words: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results as a ``dtype`` array, and each word's offset into it."""
        unique_words, inverse_idx = distinct(words)
        unique_words = unique_words.cast(pa.binary())
        match_idx = pc.index_in(self.known["word"], unique_words)
        hits = self.known["result"].filter(match_idx.is_valid())
        result_idx = np.full(len(unique_words), -1)
        result_idx[match_idx.drop_null().to_numpy()] = np.arange(len(hits))
        miss_idx = np.flatnonzero(result_idx < 0)
        result_idx[miss_idx] = len(hits) + np.arange(len(miss_idx))

        misses = unique_words.take(miss_idx)
        computed = pa.array(
            self.compute(misses.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        results = pa.concat_arrays([*hits.chunks, computed]).take(result_idx)
        if self.known.nbytes > CACHE_BYTES:
            self.known = pa.table([unique_words, results], schema=self.known.schema)
        elif len(misses):
            self.known = pa.concat_tables(
                [self.known, pa.table({"word": misses, "result": computed})]
            )
        data, offsets = flatten_bytes(results.take(inverse_idx))
        return data.view(dtype), offsets // np.dtype(dtype).itemsize
