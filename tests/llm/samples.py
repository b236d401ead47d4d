"""Synthetic texts and DataFrames whose column names collide with the operators' internal ones."""

import random
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlex.llm.encoding import resolve_tokenizer_path

CLASHING_NAMES = (
    """row key start length size count ids tokens score kept root term terms section
    part site tree bytes tie n_bytes position row_id offset a.b""".split()
)
# Tokenizer edge cases: unusual whitespace, combining marks, contractions, recent Unicode letters.
EDGE_CASE_FRAGMENTS = [
    *"aB.,'éÉß×İΣ中😀1\t\r\n\n   \x00\x1c\x85\xa0 \u3000\u0301\u088f\U00011de0",
    *("the", "'s", "23", "<|endoftext|>"),
]


def make_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that expose column name collisions in operators."""
    df = spark.createDataFrame(list(rows), schema)
    return df.select("*", *(F.lit("clash").alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_frame(spark, rows, "doc_id long, text string")


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "an be ci do er fu ga hi jo ka lu mé no pa qui ro sa tü ve wo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, a null id, and duplicate rows and ids."""
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", random_text(rng, 30_000), "x" * 5_000]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(20)]
    duplicate = (-7, random_text(rng, 90))
    id_cases = [
        duplicate,
        duplicate,
        (None, random_text(rng, 40)),
        (2**40, "far away"),
        (2**40, "and again"),
    ]
    return [*enumerate(texts), *id_cases]


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    edges = list(edges)
    components = {node: node for edge in edges for node in edge}
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components
