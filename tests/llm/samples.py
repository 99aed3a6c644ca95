"""Small synthetic text corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r ",
    "One",
    "two  Words",
    "  leading and trailing  ",
    "ÉCOLE école straße ΣΊΣΥΦΟΣ e\u0301 no\u00a0break wide\u3000space",
    "emoji 😀😀 and 漢字のテキスト 𓀀",
    "it's 12,345.6% <|endoftext|> <s> a\x00b end...",
    "x" * 3000,
    "again and " * 700,
]

# Italian, Portuguese, Dutch and lorem ipsum: languages related to those in the sample corpus.
FOREIGN_TEXTS = [
    "Ieri sera siamo andati a cena con alcuni amici in un piccolo ristorante vicino alla stazione.",
    "Ontem à noite fomos jantar com alguns amigos num pequeno restaurante perto da estação.",
    "Gisteravond zijn we met een paar vrienden gaan eten in een klein restaurant bij het station.",
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt.",
]


def texts_table(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with dummy ``extra_columns`` to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return docs.withColumns({name: lit("extra") for name in extra_columns})


def read_stored_texts(folder: str) -> list[tuple[int, str]]:
    table = pq.read_table(Path(folder) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def random_prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate short random texts mixing characters and tokens that tokenizers treat specially."""
    whitespace = [*"    \n\n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b"]
    symbols = [
        *".,!?'\"<>|-$\0\u0301\u0338€—",
        "'s",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<s>",
        "</w>",
    ]
    words = [*"asT7éİßΣжあ漢😀²", "the", "Word", "42", "<0x41>"]
    rng = random.Random(seed)
    fragments = whitespace + symbols + words * 2
    return ["".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(count)]


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split the UTF-8 bytes of ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def connected_components(nodes, edges) -> dict:
    """Map each node to its connected component by running label propagation to convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
