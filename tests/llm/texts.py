"""Small synthetic text corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavegrade.llm.batches import ddl_to_arrow_schema

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def make_df(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = ddl_to_arrow_schema(ddl)
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    table = pa.Table.from_arrays(columns, schema=schema)
    return spark.createDataFrame(table, StructType.fromDDL(ddl)).repartition(2)


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "sun",
        "é",
        "ra",
        "vo",
        "the",
        "in",
        "ost",
        "al",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "  two  spaces,\ttab\r\nand 'll it's 'RE ''s   \n",
    "ünï çödé 漢字かな 🧬👩‍🔬 ٣٤٥ ²Ⅷ  x\x1c\x85",
    "<|endoftext|> <s> </s> <unk> <0x0A> ▁under▁score",
    "a" * 20_000,
    " " * 3_000 + "x",
    generate_text(1, 60_000),
]
# Includes a null ID, a duplicate row, and an ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (100, "twice"),
    (100, "twice"),
    (100, "another"),
]
