"""SentencePiece encoding and decoding for DataFrames."""

from array import array
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
    unhex,
)

from flatlens.llm.arrays import to_list_array
from flatlens.llm.frames import map_texts, broadcast_with_code
from flatlens.llm.pieces import NO_PIECE, START, PieceModel
from flatlens.llm.word_cache import WordCache


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add or replace ``ids`` with the token ids of each full text's best segmentation.

    A single Aho-Corasick pass finds and scores all pieces, and backtracking recovers the best path.
    Ties favor the longer final piece. Null and empty texts produce no ids. Rows are encoded
    independently, so duplicates are preserved and empty input stays empty. A very long text is
    encoded in a single task, whose memory use grows with the text length.
    """
    encoder_bc = broadcast_with_code(
        docs.sparkSession, (model, WordCache(partial(_encode_pre_tokens, model)))
    )

    def encode_batch(texts: pa.Array) -> dict:
        piece_model, cache = encoder_bc.value
        pre_tokens, text_offsets = piece_model.pre_tokens(texts)
        ids, offsets = cache.values(pre_tokens, "i4")
        return {"ids": to_list_array(ids, offsets[text_offsets])}

    return map_texts(docs, text_col, encode_batch, "ids array<int>")


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text for each list of token ids.

    This inverts ``encode`` apart from the model's normalization: U+2581 always decodes to a space.
    A null list decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown
    piece, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    # Pass the whole vocabulary as one string literal, which Spark constant-folds into an array.
    hex_pieces = [surface.hex() for surface in model.surfaces]
    vocab = split(lit(",".join(hex_pieces)), ",")
    unknown = lit(hex_pieces[model.unknown_id])
    hex_tokens = transform(
        ids_col,
        lambda token_id: coalesce(get(vocab, token_id.try_cast("int")), unknown),
    )
    text = make_valid_utf8(unhex(concat_ws("", hex_tokens)).cast("string"))
    return df.withColumn(
        "decoded", regexp_replace(text, r"\A ", "") if model.adds_space else text
    )


def _encode_pre_tokens(model: PieceModel, pre_tokens: list[bytes]) -> list[bytes]:
    results = []
    for pre_token in pre_tokens:
        text = pre_token.decode()
        backpointers = array("i")
        ids = array("i")
        for cells in model.walk([START], text):
            backpointers.fromlist([piece for _, _, piece, _ in cells])
        end = len(text)
        while end:
            if (piece := backpointers[end - 1]) == NO_PIECE:
                end -= 1
                ids.extend(reversed(model.fallback_ids(text[end])))
            else:
                end -= len(model.surfaces[piece].decode())
                ids.append(piece)
        results.append(ids[::-1].tobytes())
    return results
