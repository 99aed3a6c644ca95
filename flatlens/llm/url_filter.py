"""URL filtering with allow/block rules and character n-gram models trained on their verdicts."""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    make_valid_utf8,
    pmod,
    regexp_extract,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from flatlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from flatlens.llm.key_tables import KeyExtractor, KeyTable, sum_key_values, count_keys
from flatlens.operators.joins import salted_join
from flatlens.operators.staging import checkpointed, stage

ALLOW, BLOCK = "allow", "block"
UNSEEN_CHARACTER = 1 / 256
CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def match_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first "://" and is ASCII-lowercased. The path ends at "?" or "#". Both are
    empty for a null URL or one without "://". Ties in rule length go to the rule listed first.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    url = coalesce(url_col, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    dotted_host = concat(lit("."), "host")
    conditions = [
        (
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            rule,
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    null_string = lit(None).cast("string")
    return pages.withColumns({"host": _ascii_lower(host), "path": path}).withColumns(
        {
            "rule": coalesce(
                *(when(cond, rule.name) for cond, rule in conditions), null_string
            ),
            "verdict": coalesce(
                *(when(cond, rule.verdict) for cond, rule in conditions), null_string
            ),
        }
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    max_block_probability: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of its matching rule, falling back to the character models.

    Two Markov models with up to ``order`` characters of context and Witten-Bell smoothing are
    trained on the URLs that the rules allow and block. ``log_ratio`` is a URL's per-character
    log-likelihood ratio of blocked to allowed. A fifth of the rule-labeled URLs is held out to fit
    a logistic curve from the ratio to ``block_chance``. A URL with no matching rule is blocked if
    that probability exceeds ``max_block_probability``.

    Returns the id, the columns added by ``match_rules``, ``log_ratio`` and ``block_chance`` for
    each row. A null URL is scored as an empty string. If either verdict has no training URLs, the
    ratio is 0, the probability is 0.5 and the default is to allow. Null ids are preserved, and
    duplicate rows all count. Other columns are ignored, and an empty input gives an empty result.
    Each URL is scored in full by a single task, whose memory use grows with the URL's length.
    """
    urls = pages.select(col(id_col).alias("id"), col(url_col).alias("url"))
    labeled = match_rules(urls, rules).withColumn(
        "held_out", pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    )
    normalized_url = _ascii_lower(make_valid_utf8(coalesce("url", lit(""))))
    text = concat(lit("\x02" * order), normalized_url, lit("\x03")).cast("binary")
    extractor = KeyExtractor(partial(_extract_ngrams, size=order + 1), "binary")
    train_filters = {
        verdict: ~col("held_out") & (col("verdict") == verdict)
        for verdict in (ALLOW, BLOCK)
    }
    counts = stage(
        count_keys(labeled, text, extractor, **train_filters),
        **{x: F.sum(x) for x in train_filters},
    )
    has_both_classes = all(counts.metrics.values())

    zero_ratios = counts.rows.withColumn("ratio", lit(0))
    ratios = (
        _with_ngram_log_ratios(counts.rows, order) if has_both_classes else zero_ratios
    )
    lookup = checkpointed(ratios.select("key", "uses", "ratio", lit(1).alias("length")))
    passthrough_cols = [col(name) for name in labeled.drop("url").columns]
    sums = sum_key_values(
        labeled,
        text,
        passthrough_cols,
        KeyTable(extractor, lookup, {"ratio": 0.0, "length": 1}),
    )
    scored = checkpointed(sums.withColumn("log_ratio", col("ratio") / col("length")))

    slope, intercept = _calibrate(scored) if has_both_classes else (1.0, 0.0)
    block_probability = 1 / (1 + exp(-slope * col("log_ratio") - intercept))
    predicted_verdict = when(
        block_probability > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        col("id").alias(id_col),
        "host",
        "path",
        "rule",
        coalesce("verdict", predicted_verdict).alias("verdict"),
        "log_ratio",
        block_probability.alias("block_chance"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_ngrams(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Extract all n-grams of ``size`` characters. Each text must be at least that long."""
    data, offsets = flatten_bytes(texts)
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    text_starts = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.diff(text_starts) - size + 1
    starts = concat_ranges(text_starts[:-1], ngram_counts)
    lengths = char_offsets[starts + size] - char_offsets[starts]
    return to_binary_array(
        data[concat_ranges(char_offsets[starts], lengths)], lengths_to_offsets(lengths)
    ), lengths_to_offsets(ngram_counts)


def _with_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Add ``ratio``: the log probability of each n-gram's last character, blocked minus allowed.

    A context seen n times with t distinct successors has a backoff weight of t / (n + t).
    """
    lengths = explode(sequence(lit(1), lit(order + 1)))
    suffixes = counts.withColumn("size", lengths).withColumn(
        "ending", right(col("key").cast("string"), col("size"))
    )
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK))
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(left("ending", length("ending") - 1))

    def smoothing_weights(verdict: str) -> Column:
        n_successors = greatest(count_if(col(verdict) > 0).over(context_window), lit(1))
        total = F.sum(verdict).over(context_window) + n_successors
        return struct(
            (col(verdict) / total).alias("own"), (n_successors / total).alias("rest")
        )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            return level[verdict]["own"] + level[verdict]["rest"] * lower_order_prob

        return log(aggregate("levels", lit(UNSEEN_CHARACTER), interpolate))

    weights = suffix_counts.select(
        "ending",
        *(smoothing_weights(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)),
    )
    levels = sort_array(collect_list(struct("size", ALLOW, BLOCK)))
    return (
        salted_join(suffixes.drop(ALLOW, BLOCK), weights, ["ending"], "key")
        .groupBy("key", "uses")
        .agg(levels.alias("levels"))
        .withColumn("ratio", log_probability(BLOCK) - log_probability(ALLOW))
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on all held-out, rule-labeled URLs.

    Log ratios are counted in bins of width 0.01; smoothing limits these to a few thousand. If
    either verdict is missing, returns (1, 0), so the sign of the ratio decides.
    """
    holdout = scored.filter(col("held_out") & col("verdict").isNotNull())
    verdict_counts = (count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK))
    bins = holdout.groupBy(F.round("log_ratio", 2)).agg(*verdict_counts).collect()
    ratio, allowed, blocked = np.array(sorted(bins), float).reshape(-1, 3).T
    if not allowed.any() or not blocked.any():
        return 1.0, 0.0
    # Smooth the targets away from 0 and 1 to keep the weights finite under perfect separation.
    target = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    design = np.column_stack([ratio, np.ones(len(ratio))])
    bin_counts = allowed + blocked
    weights = np.zeros(2)
    for _ in range(50):
        prob = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (bin_counts * prob * (1 - prob)) @ design + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (target - bin_counts * prob))
    return float(weights[0]), float(weights[1])
