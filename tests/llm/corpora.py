"""Small synthetic test corpora and reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import random
import re
import string
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tasteloom.llm.ragged import RaggedArray
from tasteloom.llm.vocabulary import vocabulary_path
from tasteloom.sources.tables import table_path
from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "spans",
        "text_key",
        "tile",
        "start",
        "stop",
        "hash",
        "digest",
        "ids",
        "length",
    ),
    *(
        "score",
        "predicted",
        "label",
        "count",
        "counts",
        "rank",
        "pos",
        "sketch",
        "matches",
    ),
    *(
        "component_id",
        "n_shingles",
        "words",
        "region",
        "copies",
        "features",
        "vector",
        "a.b",
    ),
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\n "),
    (None, "a text without an id"),
    (None, None),
    (903, "twice the very same row"),
    (903, "twice the very same row"),
    (904, "one id"),
    (904, "with two texts"),
    (-(2**62), "\x00 größer 日本語 😀\r\n<|endoftext|>"),
]

FRAGMENTS = [
    *(
        "a",
        "l",
        "ll",
        "r",
        "e",
        "v",
        "s",
        "t",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "1",
    ),
    *(
        "23",
        "é",
        "日本",
        "😀",
        ".",
        "!",
        "<|endoftext|>",
        "<|",
        "the",
        "aaaaaaa",
        "-----",
        "\x00",
    ),
    *("\x1c", "\x85", "ing", "==", "²", "́"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=25)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame from (doc_id, text) rows and add every column in ``CONFLICTING_COLUMNS``."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, rows, DOCS_SCHEMA)
        .repartition(n_partitions)
        .selectExpr("*", *extra_columns)
    )


def to_ragged_bytes(texts):
    """Encode strings as the ragged byte array that executor-side functions expect."""
    return RaggedArray.from_bytes([text.encode() for text in texts])


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words that are unique with high probability."""
    return [f"w{rng.getrandbits(48):x}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + n_deleted] = random_words(rng, n_inserted)
    return words


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    """Return all shingles of ``width`` words. A text with fewer words forms one shingle, if it has any."""
    words = words_of(text)
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


@cache
def rank_encoder(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    """Build a tiktoken encoding from a BPE rank file."""
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


def library_ids(text: str | None) -> list[int]:
    """Return reference token ids from the ``tokenizers`` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def query_table(query: str, data: str, name: str) -> pa.Table:
    """Run a DuckDB query against one table in a data directory."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data, name)}')"
        )
        return pa.table(connection.sql(query))
