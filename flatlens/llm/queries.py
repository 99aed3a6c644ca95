"""Queries that run each corpus operator with production settings on full input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    when,
)

from flatlens.llm import (
    bpe,
    embedding_dedup,
    language_id,
    lm_scoring,
    packing,
    piece_coding,
    simhash,
    suffix_dedup,
    token_counts,
    top_k,
    url_filter,
    whitening,
)
from flatlens.llm.alignment import Alignment
from flatlens.llm.pieces import PieceModel
from flatlens.llm.token_chunks import PieceTokenizer
from flatlens.llm.url_filter import ALLOW, BLOCK, Rule
from flatlens.llm.word_cache import resolve_tokenizer_path
from flatlens.operators.staging import checkpointed, ensure_min_partitions
from flatlens.sources.tables import table_path
from flatlens.sources.versions import Folder

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tokens in each document's best-scoring segmentation, to size training budgets."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL), follow_merges=False)
    counts = token_counts.count_tokens(_read(spark, input_dir, "documents"), model)
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.95 and flag each cluster's first as kept."""
    return embedding_dedup.find_near_duplicates(
        _read(spark, input_dir, "embeddings"), threshold=0.95
    )


def best_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top five matches by inner product for each vector whose id is divisible by 50."""
    embeddings = _read(spark, input_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", top_k.quantize_vector(col("embedding"), scale=256)
    )
    return top_k.search(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def sentencepiece_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document as its best-scoring pieces and check whether decoding restores it."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL), follow_merges=False)
    encoded = piece_coding.encode(_read(spark, input_dir, "documents"), model)
    return piece_coding.decode(encoded, model).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document statistics."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        _read(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens, with a checksum for each piece."""
    documents = _read(spark, input_dir, "documents")
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
    )
    return packing.regroup_partial_steps(checkpointed(pieces))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to similarity to rule-matched URLs."""
    return url_filter.filter_urls(_read(spark, input_dir, "pages"), URL_RULES)


def simhash_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking at Hamming distance <= 3."""
    documents = _read(spark, input_dir, "documents")
    clustered = simhash.near_duplicates(documents, shingle_words=3, max_distance=3)
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def identified_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of each document and page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained on the document labels. Pages add their declared language and host as
    evidence; documents use their source as the host.
    """
    documents = _read(spark, input_dir, "documents")
    pages = _read(spark, input_dir, "pages")
    page_texts = pages.select(
        "page_id",
        language_id.visible_text(col("html")).alias("text"),
        language_id.url_host(col("url")).alias("host"),
        language_id.declared_language(col("html")).alias("declared"),
    )
    texts = documents.select("doc_id", "text", col("source").alias("host"))
    texts = texts.unionByName(page_texts, allowMissingColumns=True)
    model = language_id.train_language_model(documents)
    scored = checkpointed(language_id.with_likelihoods(texts, model).drop("text"))
    predictions = language_id.fuse_evidence(scored, model, col("host"), col("declared"))
    return predictions.select(
        "doc_id",
        "page_id",
        "host",
        "declared",
        "text_language",
        "language",
        "confidence",
        "kept",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus minus a fixed 1/7 holdout."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_texts(_read(spark, input_dir, "documents"), is_held_out)


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each vector onto the top 32 principal components, scaled to unit variance.

    Inputs are quantized to steps of 1/64 with a zero point of 1,000,000. ``deviation`` grows
    quadratically with the row count. If it overflows 64 bits, it is null and ``wide_deviation``
    holds the value as a string.
    """
    vectors = _read(spark, input_dir, "embeddings")
    model = whitening.fit_whitening(
        vectors, 32, whitening.FixedPoint(scale=64, zero=1_000_000)
    )
    deviation = col("deviation")
    deviation_long = col("deviation").try_cast("long")
    whitened = whitening.whiten(vectors, model).withColumns(
        {
            "deviation": deviation_long,
            "wide_deviation": when(deviation_long.isNull(), deviation.cast("string")),
        }
    )
    return whitened.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.center.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
        "wide_deviation",
    )


def aligned_tokenizers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the alignment links."""
    alignment = Alignment(
        _read(spark, input_dir, "documents"),
        bpe.BpeModel(resolve_tokenizer_path(BYTE_TOKENIZER), match_special=False),
        PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL)),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    groups = alignment.groups().withColumn("groups_sha256", digest)
    return groups.join(alignment.link_scores(), "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, returning digests of the ids and decoded text."""
    documents = _read(spark, input_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(
        documents, bpe.BpeModel(resolve_tokenizer_path(PACKING_TOKENIZER))
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table and partition it across all cores, as a small file may have one row group."""
    source = Folder(spark, table_path(spark, input_dir, table_name))
    df = spark.read.schema(TABLES[table_name]).parquet(source.path)
    parallelism = spark.sparkContext.defaultParallelism
    if source.is_file() and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return ensure_min_partitions(df)
