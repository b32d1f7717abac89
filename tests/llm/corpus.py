"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slotcast.session import create_small_dataframe

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "spans",
    "node",
    "offset",
    "piece",
    "row",
    "own",
    "place",
    "_file",
    "_start",
    "token",
    "count",
    "digest",
    "group",
    "before",
    "_tokens",
    "_best",
    "_metadata",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER))


def make_random_words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for new_word in make_random_words(num_edits, -seed - 1_000_000):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_removed] = [new_word] * num_added
    return words


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents with nulls, blanks, unusual characters, very long words and texts, and duplicate rows and IDs."""
    duplicate_text = " ".join(make_random_words(70, 9001))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "ONE"),
        (9005, "a\x00b c d e f \x1c \x85 İ ΟΔΟΣ é 👩‍👩‍👧 中文 it's 1234"),
        (9006, "x" * 30_000),
        (9007, "x" * 29_999 + "y"),
        (9008, " ".join(make_random_words(40_000, 9008))),
        (9009, "again " * 300),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, " ".join(make_random_words(60, 9011))),
        (9011, " ".join(make_random_words(60, 9012))),
        (None, duplicate_text),
        (None, " ".join(make_random_words(60, 9013))),
        (None, None),
        (-(2**63), "\n".join(make_random_words(55, 9014))),
        (2**63 - 1, "\t ".join(make_random_words(55, 9014))),
    ]


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that could collide with an operator's internal columns."""
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def extra_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
