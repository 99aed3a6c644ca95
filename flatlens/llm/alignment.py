"""Align the output of two tokenizers by byte offset.

A cut is a token boundary shared by both tokenizers, and the tokens between two cuts form a group.
Each chunk (byte range) of a text yields a fragment: an incomplete prefix up to its first cut,
complete groups, and an incomplete suffix. Merging adjacent fragments is associative, so the chunks
of a long text are aligned in separate tasks and combined by tree aggregation.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from flatlens.llm import token_chunks
from flatlens.llm.arrays import text_slices
from flatlens.llm.frames import broadcast_with_code, to_utf8_bytes
from flatlens.llm.key_tables import KeyExtractor, KeyTable, sum_key_values, count_keys
from flatlens.llm.token_chunks import SIDES, TOKENS, Chunker, Tokenizer
from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import checkpointed, spread, stage

_FRAGMENT = (
    "struct<n_cuts: bigint, closed: string,"
    " n_a: bigint, prefix_a: array<int>, suffix_a: array<int>,"
    " n_b: bigint, prefix_b: array<int>, suffix_b: array<int>>"
)
_AXES = ("byte", *SIDES)
_POSITION = "struct<byte: bigint, a: bigint, b: bigint>"
_LINK = (
    "struct<byte_start: bigint, byte_end: bigint, a_position: bigint, a_id: int, a_share: double,"
    " b_position: bigint, b_id: int, b_share: double>"
)
_SCORES = ("n_links", "n_best", "count_sum")


class Alignment:
    """Token alignment between tokenizers ``a`` and ``b`` over a DataFrame of texts.

    Each text is prefixed with a space and tokenized once per tokenizer. A text that is null, empty
    or fails to round-trip through either tokenizer has no tokens, and all its metrics are 0. Each
    input row gets a surrogate key, ``row``, which is the join key between results. Null ids are
    therefore preserved, and duplicate rows are counted and returned once per occurrence. Other
    columns are ignored, and empty input produces empty results.

    Texts are tokenized in batches within their input partition. Texts longer than ``chunk_bytes``
    are split into chunks, which are distributed across all tasks and merged ``fan_in`` at a time.
    Other texts are never shuffled.
    """

    def __init__(
        self,
        docs: DataFrame,
        a: Tokenizer,
        b: Tokenizer,
        chunk_bytes: int = 2**16,
        fan_in: int = 32,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if chunk_bytes < 1 or fan_in < 2:
            raise ValueError(
                "A chunk has at least one byte, and a step composes at least two"
            )
        chunker = Chunker([a, b], chunk_bytes)
        chunker_bc = broadcast_with_code(docs.sparkSession, chunker)
        self._lengths = chunker.lengths
        self._fan_in = fan_in
        self._id_col = id_col
        self._links = KeyExtractor(
            partial(token_chunks.links, chunker.lengths), "bigint"
        )

        def chunk_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    text_indices, columns = chunker_bc.value.chunks(
                        batch["text"][row_slice]
                    )
                    keys = {
                        name: batch[name][row_slice].take(text_indices)
                        for name in ("row", "id")
                    }
                    yield pa.record_batch(keys | columns)

        input_df = docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_col).alias("id"),
            to_utf8_bytes(text_col).alias("text"),
        )
        output_types = {"place": "int", "n_chunks": "int", **TOKENS}
        null_cols = (
            lit(None).cast(dtype).alias(name) for name, dtype in output_types.items()
        )
        chunks_df = input_df.mapInArrow(
            chunk_batches, input_df.select("row", "id", *null_cols).schema
        )
        staged = stage(chunks_df, most_chunks=F.max("n_chunks"))
        self._chunks = staged.rows
        self._most_chunks = staged.metrics["most_chunks"] or 1

    def groups(self) -> DataFrame:
        """Return the id, token counts ``n_a`` and ``n_b``, ``n_groups`` and ``groups`` per ``row``.

        ``groups`` is a string such as ``a1,a2|b1;a3|b2,b3``. Use ``parse_groups`` to parse it.
        """
        n_chunks = col("n_chunks")
        merged_dfs = [self._fragments(self._chunks.filter(n_chunks == 1))]
        tree_capacity = 1
        # Reduce texts separately for each tree depth to avoid unnecessary shuffles.
        while tree_capacity < self._most_chunks:
            chunks_df = self._chunks.filter(
                n_chunks.between(tree_capacity + 1, tree_capacity * self._fan_in)
            )
            fragments_df = self._fragments(spread(chunks_df, "row", "place"))
            for _ in merged_dfs:
                fragments_df = merge_adjacent_fragments(fragments_df, self._fan_in)
            merged_dfs.append(fragments_df)
            tree_capacity *= self._fan_in
        groups = concat(_format_group(col("prefix_a"), col("prefix_b")), "closed")
        return (
            reduce(DataFrame.unionByName, merged_dfs)
            .select("row", "id", "fragment.*")
            .select(
                "row",
                col("id").alias(self._id_col),
                "n_a",
                "n_b",
                col("n_cuts").alias("n_groups"),
                when(col("n_cuts") > 0, groups).otherwise("").alias("groups"),
            )
        )

    def spans(self) -> DataFrame:
        """Return the id and half-open ranges for each ``row`` and zero-based ``group``.

        ``byte_start`` and ``byte_end`` are byte offsets into the text, including its leading space.
        ``a_start``, ``a_end``, ``b_start`` and ``b_end`` are token offsets, so per-token values
        such as log probabilities can be aggregated and compared by group. Texts without tokens
        produce no rows. Texts are never reassembled: only a few totals per chunk are shuffled to a
        single task.
        """
        single_chunk_df, multi_chunk_df = (
            self._chunks.filter(f"n_chunks {cond}") for cond in ("= 1", "> 1")
        )
        multi_chunk_df = self._cuts(spread(multi_chunk_df, "row", "place"))
        with_offsets_df = multi_chunk_df.join(
            _compute_range_offsets(multi_chunk_df), ["row", "place"]
        )
        chunks_df = self._cuts(single_chunk_df).unionByName(
            with_offsets_df, allowMissingColumns=True
        )
        prev_cuts = F.slice(
            array_prepend("cuts", lit(None).cast(_POSITION)), 1, size("cuts")
        )
        cut_pairs = arrays_zip(prev_cuts.alias("opening"), col("cuts").alias("closing"))
        bounds = []
        for axis in _AXES:
            offset = coalesce(f"origin.{axis}", lit(0))
            start = coalesce(
                offset + col(f"col.opening.{axis}"), f"last_cut.{axis}", lit(0)
            )
            end = offset + col(f"col.closing.{axis}")
            bounds += [start.alias(f"{axis}_start"), end.alias(f"{axis}_end")]
        group_index = coalesce("cuts_before", lit(0)) + col("pos")
        return chunks_df.select("*", posexplode(cut_pairs)).select(
            "row", col("id").alias(self._id_col), group_index.alias("group"), *bounds
        )

    def links(self) -> DataFrame:
        """Return one record per ``row`` and pair of overlapping tokens, including the id.

        ``byte_start`` and ``byte_end`` delimit the overlap, using the same offsets as ``spans``.
        ``a_position``, ``a_id`` and ``a_share`` hold the A token's zero-based position, its id and
        the fraction of its bytes in the overlap; likewise for B. Texts without tokens produce no
        rows.
        """
        single_chunk_df, multi_chunk_df = (
            self._chunks.filter(f"n_chunks {cond}") for cond in ("= 1", "> 1")
        )
        offsets_df = _compute_range_offsets(
            self._cuts(spread(multi_chunk_df, "row", "place"))
        )
        with_offsets_df = multi_chunk_df.join(
            offsets_df.select("row", "place", "origin"), ["row", "place"]
        )
        chunks_df = spread(with_offsets_df, "row", "place").unionByName(
            single_chunk_df, allowMissingColumns=True
        )
        links_df = self._per_chunk(
            chunks_df, token_chunks.overlaps, links=f"array<{_LINK}>"
        )
        axes = {
            "byte_start": "byte",
            "byte_end": "byte",
            "a_position": "a",
            "b_position": "b",
        }
        return (
            links_df.select("row", "id", "origin", inline("links"))
            .withColumns({x: col(x) + zeroifnull(f"origin.{axes[x]}") for x in axes})
            .drop("origin")
            .withColumnRenamed("id", self._id_col)
        )

    def carry(self, values: DataFrame, source: str = "b") -> DataFrame:
        """Redistribute per-token values, such as log probabilities, to the other tokenizer's tokens.

        ``values`` contains the id, ``position`` and ``value`` for tokens on the ``source`` side.
        Each value is split among target tokens in proportion to byte overlap, preserving each
        group's sum. The result contains ``row``, the id, ``position`` and ``value`` for each target
        token. Duplicate entries are summed. Null values, null ids and unknown positions are
        ignored, and target tokens with no matching value get null.
        """
        if source not in SIDES:
            raise ValueError(f"The source is one of the sides {SIDES}")
        (target,) = set(SIDES) - {source}
        join_keys = ["id", f"{source}_position"]
        source_df = values.select(self._id_col, "position", "value").toDF(
            *join_keys, "value"
        )
        totals_df = source_df.groupBy(join_keys).agg(F.sum("value").alias("value"))
        return (
            self.links()
            .withColumnRenamed(self._id_col, "id")
            .transform(join_lookup, totals_df, join_keys, "row", "left")
            .groupBy("row", "id", col(f"{target}_position").alias("position"))
            .agg(F.sum(col("value") * col(f"{source}_share")).alias("value"))
            .withColumnRenamed("id", self._id_col)
        )

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` for each overlapping (``a_id``, ``b_id``) token pair.

        ``is_best`` flags the highest count per ``b_id``, including ties, giving a B-to-A mapping.
        """
        a_id = shiftright("key", 32).cast("int").alias("a_id")
        return self._pairs.select(a_id, "b_id", col("uses").alias("count"), "is_best")

    def link_scores(self) -> DataFrame:
        """Aggregate link statistics per ``row``.

        ``n_links`` counts all links, ``n_best`` counts those flagged ``is_best``, and ``count_sum``
        sums the pair counts of all links.
        """
        values = lit(1), col("is_best"), col("uses")
        scores = (
            value.cast("long").alias(name) for value, name in zip(values, _SCORES)
        )
        defaults = dict.fromkeys(_SCORES, 0)
        table = KeyTable(
            self._links, self._pairs.select("key", "uses", *scores), defaults, "bigint"
        )
        chunk_scores_df = sum_key_values(
            self._chunks, struct(*TOKENS), [col("row")], table
        )
        return chunk_scores_df.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in _SCORES)
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        counts_df = count_keys(self._chunks, struct(*TOKENS), self._links)
        counts_df = checkpointed(
            counts_df.withColumn("b_id", (col("key") % 2**32).cast("int"))
        )
        max_counts_df = counts_df.groupBy("b_id").agg(F.max("uses").alias("highest"))
        joined_df = join_lookup(counts_df, max_counts_df, ["b_id"], "key")
        return joined_df.withColumn("is_best", col("uses") == col("highest"))

    def _cuts(self, chunks_df: DataFrame) -> DataFrame:
        output_types = {"cuts": f"array<{_POSITION}>", "end": _POSITION}
        return self._per_chunk(chunks_df, token_chunks.group_ends, **output_types)

    def _per_chunk(
        self, chunks_df: DataFrame, func: Callable[..., dict], **output_types: str
    ) -> DataFrame:
        """Replace the token columns with those computed by ``func``, typed by ``output_types``."""
        lengths = self._lengths
        passthrough_cols = chunks_df.drop("n_chunks", *TOKENS).columns

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["tokens"]):
                    columns = {
                        name: batch[name][row_slice] for name in passthrough_cols
                    }
                    yield pa.record_batch(
                        columns | func(lengths, batch["tokens"][row_slice])
                    )

        input_df = chunks_df.select(*passthrough_cols, struct(*TOKENS).alias("tokens"))
        null_cols = {
            name: lit(None).cast(dtype) for name, dtype in output_types.items()
        }
        return input_df.mapInArrow(
            map_batches, input_df.drop("tokens").withColumns(null_cols).schema
        )

    def _fragments(self, chunks_df: DataFrame) -> DataFrame:
        lengths = self._lengths

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = token_chunks.group_labels(max(map(len, lengths)))
            for batch in batches:
                for row_slice in text_slices(batch["tokens"]):
                    fragments = token_chunks.build_fragments(
                        lengths, labels, batch["tokens"][row_slice]
                    )
                    yield batch[row_slice].drop_columns("tokens").append_column(
                        "fragment", fragments
                    )

        input_df = chunks_df.select(
            "row", "id", "place", struct(*TOKENS).alias("tokens")
        )
        template_df = input_df.drop("tokens").withColumn(
            "fragment", lit(None).cast(_FRAGMENT)
        )
        return input_df.mapInArrow(align_batches, template_df.schema)


def compose(left: Column, right: Column) -> Column:
    """Merge adjacent fragments. If both have cuts, the left suffix and right prefix form a group."""
    left_has_cuts = left["n_cuts"] > 0
    right_has_cuts = right["n_cuts"] > 0
    boundary_tokens, fields = [], []
    for side in SIDES:
        count = f"n_{side}"
        prefix = f"prefix_{side}"
        suffix = f"suffix_{side}"
        boundary_tokens.append(concat(left[suffix], right[prefix]))
        fields += [
            left[count] + right[count],
            when(right_has_cuts & ~left_has_cuts, boundary_tokens[-1]).otherwise(
                left[prefix]
            ),
            when(right_has_cuts, right[suffix]).otherwise(
                concat(left[suffix], right[suffix])
            ),
        ]
    boundary_group = when(
        left_has_cuts & right_has_cuts,
        concat(lit(";"), _format_group(*boundary_tokens)),
    )
    complete_groups = concat_ws("", left["closed"], boundary_group, right["closed"])
    return struct(left["n_cuts"] + right["n_cuts"], complete_groups, *fields).cast(
        _FRAGMENT
    )


def merge_adjacent_fragments(fragments_df: DataFrame, fan_in: int) -> DataFrame:
    """Run one tree aggregation level, merging every ``fan_in`` consecutive fragments of a row."""
    parent = floor(col("place") / fan_in).cast("int").alias("parent")
    sorted_fragments = sort_array(collect_list(struct("place", "fragment")))["fragment"]
    merged = aggregate(F.slice("parts", 2, fan_in), get("parts", 0), compose)
    return (
        fragments_df.groupBy("row", "id", parent)
        .agg(sorted_fragments.alias("parts"))
        .select("row", "id", col("parent").alias("place"), merged.alias("fragment"))
    )


def parse_groups(groups: Column) -> Column:
    """Parse an ``Alignment.groups`` string into an array of structs with token ids ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (split(split(group, r"\|")[i], ",").cast("array<int>") for i in range(2))
        return struct(*(side.alias(name) for side, name in zip(ids, SIDES)))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _compute_range_offsets(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's offsets in its text, the count of preceding cuts and the last such cut."""
    last_cut = try_element_at("cuts", lit(-1)).alias("last")
    totals_df = chunks_df.select(
        "row", "place", "end", last_cut, size("cuts").alias("n_cuts")
    )
    preceding = (
        Window.partitionBy("row")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        coalesce(F.sum(f"end.{x}").over(preceding), lit(0)).alias(x) for x in _AXES
    )
    absolute_cut = struct(
        *((col(f"origin.{x}") + col(f"last.{x}")).alias(x) for x in _AXES)
    )
    return totals_df.withColumn("origin", struct(*offsets)).select(
        "row",
        "place",
        "origin",
        F.sum("n_cuts").over(preceding).alias("cuts_before"),
        F.max(when(col("n_cuts") > 0, absolute_cut)).over(preceding).alias("last_cut"),
    )


def _format_group(*sides: Column) -> Column:
    return concat_ws(
        "|", *(array_join(ids.cast("array<string>"), ",") for ids in sides)
    )
