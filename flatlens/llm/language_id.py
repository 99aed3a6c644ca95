"""Language identification that combines evidence from the text, HTML language tag and URL host."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flatlens.functions.once import expand_struct_once
from flatlens.llm.arrays import (
    SPACE,
    flatten_bytes,
    to_list_array,
    segment_sums,
    word_overlap_pattern,
    iter_text_batches,
    translate_bytes,
)
from flatlens.llm.frames import map_texts, to_utf8_bytes
from flatlens.operators.joins import join_lookup
from flatlens.operators.staging import checkpointed, stage

UNDETERMINED = "und"
FEATURES = 2**16
MAX_LANGUAGES = 256

# Smoothing: the fraction of each language's probability mass spread uniformly over all trigrams.
BACKGROUND_SHARE = 0.1
# Each letter appears in three trigrams, which naive Bayes would treat as independent evidence.
TRIGRAM_WEIGHT = 1 / 3
# A text is out of distribution for a language if its mean trigram log probability is this many
# standard deviations below the mean for that language's held-out texts.
FOREIGN_DEVIATIONS = 2.0

_LETTERS = bytes(
    x if x > 127 or chr(x).isalpha() else SPACE for x in range(256)
).lower()
_LEVELS = ("suffix", "domain", "host")
_RESULTS = ("language", "confidence", "text_language", "kept")


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams. The last language, "und", is uniform.

    For each language, ``floors`` has the per-trigram log probability of an unknown related one.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    floors: np.ndarray


def train_language_model(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Train a trigram model on labelled texts, ignoring rows with no label or no letters.

    Texts are hashed into two folds, each held out against the other to estimate how likely unseen
    text is under its own language. The model has a fixed size per language. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` labels.
    """
    label = col(label_col).cast("string").alias("label")
    labelled = docs.select(label, to_utf8_bytes(text_col).alias("text"))
    labelled = labelled.filter(~col("label").isin("", UNDETERMINED))
    labels = sorted(
        row[0] for row in labelled.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(labels) * 2 * FEATURES, np.int64)
        for batch in batches:
            label_idx = pc.index_in(batch["label"], pa.array(labels)).to_numpy()
            base_idx = (2 * label_idx + batch["half"].to_numpy()) * FEATURES
            for row_slice, chunk, *_ in iter_text_batches(
                batch["text"], word_overlap_pattern(0)
            ):
                features, offsets = _hash_trigrams(chunk)
                np.add.at(
                    counts,
                    np.repeat(base_idx[row_slice], np.diff(offsets)) + features,
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    with_folds = labelled.withColumn("half", pmod(xxhash64("text"), lit(2)))
    partial_counts = with_folds.mapInArrow(count_partition, "cell bigint, n bigint")
    cells, sums = map(
        np.asarray, partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    counts = np.bincount(cells, sums, len(labels) * 2 * FEATURES).reshape(
        -1, 2, FEATURES
    )
    counts[:, :, 0] = 0
    has_data = counts.any(axis=(1, 2))
    log_probs = _smoothed_log_probs(
        np.vstack([counts[has_data].sum(axis=1), np.ones(FEATURES)])
    )
    log_probs[:, 0] = 0
    floors = np.array([*map(_estimate_log_prob_floor, counts[has_data]), -np.inf]).clip(
        min=-np.log(FEATURES)
    )
    trained_labels = [label for label, has_text in zip(labels, has_data) if has_text]
    return LanguageModel(
        [*trained_labels, UNDETERMINED], log_probs.astype(np.float32), floors
    )


def with_likelihoods(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's per-language ``log_likelihoods``, which are all 0 if it has no letters.

    "und" is scored with the floor of the most likely language, so it ranks first when that language
    fits poorly. Very long texts are scored in word-aligned chunks, with the same result.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    floors = model.floors

    def score_batch(texts: pa.Array) -> dict:
        sums = np.zeros((len(floors), len(texts)))
        n_trigrams = np.zeros(len(texts))
        for row_slice, chunk, *_ in iter_text_batches(texts, word_overlap_pattern(0)):
            features, offsets = _hash_trigrams(chunk)
            n_trigrams[row_slice] += segment_sums(features > 0, offsets, float)
            sums[:, row_slice] += [
                segment_sums(x.take(features), offsets, float)
                for x in log_probs_bc.value
            ]
        sums[-1] = n_trigrams * floors[sums.argmax(axis=0)]
        list_offsets = np.arange(len(texts) + 1) * len(sums)
        return {
            "log_likelihoods": to_list_array(
                TRIGRAM_WEIGHT * sums.T.ravel(), list_offsets
            )
        }

    return map_texts(docs, text_col, score_batch, "log_likelihoods array<double>")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    host: Column,
    declared_tag: Column,
    wanted: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``fuse_evidence`` marks as kept, unchanged. Each text is scored once.

    Only the scores are checkpointed, keyed by text hash, text size, host and declared tag.
    """
    text = to_utf8_bytes(text_col)
    digest = xxhash64(text).alias("digest"), octet_length(text).alias("size")
    join_key = struct(
        *digest, host.alias("host"), declared_tag.alias("declared")
    ).alias("case")
    scored = with_likelihoods(docs.select(join_key, text.alias("text")), model).drop(
        "text"
    )
    evidence = col("case.host"), col("case.declared")
    classified = fuse_evidence(checkpointed(scored), model, *evidence, wanted)
    rejected = classified.filter(~col("kept")).select("case", "kept").distinct()
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    joined = join_lookup(keyed_docs, rejected, ["case"], spark_partition_id(), "left")
    return joined.filter(col("kept").isNull()).select("row.*")


def fuse_evidence(
    scored: DataFrame,
    model: LanguageModel,
    host: Column | None = None,
    declared_tag: Column | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Derive ``language``, ``confidence`` and ``kept`` from each row's ``log_likelihoods``.

    The posterior is proportional to text likelihood * P(declared tag | language) *
    P(language | host). Both distributions are leave-one-out estimates from the text evidence.
    Priors are smoothed hierarchically (host towards domain, domain towards suffix, suffix towards
    corpus) with a pseudo-count of ``prior_strength``. ``text_language`` uses the text alone.

    A row is kept if its language is in ``wanted`` (default: any known language) with at least
    ``min_confidence``. Texts that are null, have no letters or match no known language are "und"
    and not kept. Null or empty hosts and tags are ignored. Ties are broken by language name.
    Duplicate rows each count, existing result columns are replaced, and empty input stays empty.
    """
    n_languages = len(model.languages)
    host = coalesce(lower(host if host is not None else lit("")), lit(""))
    declared_tag = coalesce(
        lower(declared_tag if declared_tag is not None else lit("")), lit("")
    )
    passthrough_cols = scored.drop("log_likelihoods", *_RESULTS).columns
    has_letters = array_min("log_likelihoods") < 0
    df = scored.select(
        struct(*(scored[f"`{name}`"] for name in passthrough_cols)).alias("others"),
        host.alias("host"),
        declared_tag.alias("declared"),
        "log_likelihoods",
    )
    zero_votes = array_repeat(lit(0.0), n_languages)
    df = _with_softmax(df, "log_likelihoods", "vote").withColumn(
        "vote", when(has_letters, col("vote")).otherwise(zero_votes)
    )

    def sum_votes(name: str) -> Column:
        return array(*(F.sum(col("vote")[i]) for i in range(n_languages))).alias(name)

    vote_totals = stage(
        df.groupBy("host", "declared").agg(sum_votes("vote")),
        corpus=sum_votes("corpus"),
    )
    tags = stage(
        vote_totals.rows.filter(col("declared") != "")
        .groupBy("declared")
        .agg(sum_votes("vote")),
        tagged=sum_votes("tagged"),
    )
    corpus_votes, tagged_votes = (
        lit([votes or 0.0 for votes in totals])
        for totals in (vote_totals.metrics["corpus"], tags.metrics["tagged"])
    )
    dotted_host = when(col("host").contains("."), col("host")).otherwise("")
    host_levels = vote_totals.rows.withColumns(
        {
            "suffix": substring_index(dotted_host, ".", -1),
            "domain": substring_index(dotted_host, ".", -2),
        }
    )
    hosts = host_levels.groupBy(*_LEVELS).agg(sum_votes("host_votes"))
    for level in _LEVELS[:-1]:
        totals = (
            host_levels.filter(col(level) != "")
            .groupBy(level)
            .agg(sum_votes(f"{level}_votes"))
        )
        hosts = join_lookup(hosts, totals, [level], "host", "left")
    hosts = hosts.filter(col("host") != "").drop("suffix", "domain")
    tags = stage(tags.rows.withColumnRenamed("vote", "tag_votes"))
    # Duplicate texts have identical likelihoods, so the salt must include the other columns.
    salt = struct("log_likelihoods", col("others").cast("string"))
    df = join_lookup(df, hosts, ["host"], salt, "left")
    df = join_lookup(df, tags, ["declared"], salt, "left")

    def leave_one_out(votes: Column) -> Column:
        return zip_with(
            votes, "vote", lambda total, vote: greatest(total - vote, lit(0.0))
        )

    df = df.withColumn("prior", array_repeat(lit(1 / n_languages), n_languages))
    for votes in (corpus_votes, *(col(f"{level}_votes") for level in _LEVELS)):
        smoothed = zip_with(
            leave_one_out(votes), "prior", lambda n, p: log(n + prior_strength * p)
        )
        logits = coalesce(smoothed, transform("prior", lambda p: log(p)))
        df = _with_softmax(df.withColumn("logs", logits), "logs", "prior")
    tag_probs = zip_with(
        leave_one_out(col("tag_votes")),
        leave_one_out(tagged_votes),
        lambda n, total: (n + 1) / (total + tags.count),
    )
    context = coalesce(zip_with("prior", tag_probs, lambda p, q: p * q), "prior")
    logits = zip_with("log_likelihoods", context, lambda log_lik, p: log_lik + log(p))
    df = _with_softmax(df.withColumn("logs", logits), "logs", "posterior")

    def predict_language(probs_col: str) -> Column:
        best_idx = array_position(probs_col, array_max(probs_col)).cast("int")
        language = element_at(lit(model.languages), best_idx)
        return when(has_letters, language).otherwise(UNDETERMINED)

    confidence = when(has_letters, array_max("posterior")).otherwise(0.0)
    is_wanted = predict_language("posterior").isin(
        model.languages[:-1] if wanted is None else [*wanted]
    )
    results = predict_language("posterior"), confidence, predict_language("vote")
    results = (*results, is_wanted & (confidence >= min_confidence))
    result_cols = (result.alias(name) for result, name in zip(results, _RESULTS))
    return df.select("others.*", expand_struct_once(struct(*result_cols)))


def visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    markup_pattern = (
        r"<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
    )
    return regexp_replace(html, f"(?is){markup_pattern}", " ")


def declared_language(html: Column) -> Column:
    """Extract the primary language tag of the ``html`` element, or an empty string if absent."""
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
    return lower(regexp_extract(html, lang_pattern, 1))


def url_host(url: Column) -> Column:
    """Extract a URL's host name without user info or port, or an empty string if absent."""
    return regexp_extract(url, "://(?:[^/?#@]*@)?([^/?#:]*)", 1)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log((1 - BACKGROUND_SHARE) * probs + BACKGROUND_SHARE / FEATURES)


def _estimate_log_prob_floor(halves: np.ndarray) -> float:
    """Estimate a language's floor from two folds of trigram counts, or -inf if either is empty."""
    if not halves.any(axis=1).all():
        return -np.inf
    held_out_log_probs = _smoothed_log_probs(halves[::-1])
    mean = np.average(held_out_log_probs, weights=halves)
    std = np.sqrt(np.average((held_out_log_probs - mean) ** 2, weights=halves))
    return mean - FOREIGN_DEVIATIONS * std


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    """Add the softmax of the array column ``logits_col`` as ``output_col``."""
    weights = transform(logits_col, lambda x: exp(x - col("top")))
    total = aggregate(output_col, lit(0.0), lambda acc, x: acc + x)
    return (
        df.withColumn("top", array_max(logits_col))
        .withColumn(output_col, weights)
        .withColumn("total", total)
        .withColumn(output_col, transform(output_col, lambda x: x / col("total")))
        .drop("top", "total")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centered on each byte (0 for non-letters) and the text offsets."""
    data, offsets = flatten_bytes(texts)
    letters = translate_bytes(data, _LETTERS)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    non_empty = np.diff(offsets) > 0
    prev_bytes[offsets[:-1][non_empty]], next_bytes[offsets[1:][non_empty] - 1] = (
        SPACE,
        SPACE,
    )
    trigrams = (
        prev_bytes.astype(np.uint32) << 16 | letters.astype(np.uint32) << 8 | next_bytes
    )
    features = np.maximum(trigrams * np.uint32(0x9E3779B1) >> 16, 1) * (
        letters != SPACE
    )
    return features.astype(np.intp), offsets
