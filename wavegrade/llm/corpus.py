"""Corpus table readers, document keys, and materialization of intermediate results."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.session import new_temp_path

_NULL_ID_SENTINEL = 2**63 - 1
# Names of the columns returned by ``document_key_columns``.
DOCUMENT_KEY = ("order_id", "text_key")


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``source`` and the ground-truth ``lang``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def order_id(id_col: str = "doc_id") -> Column:
    """Return the document id as a sort key that orders nulls last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
        "order_id"
    )


def document_key_columns(
    id_col: str = "doc_id", text_col: str = "text"
) -> list[Column]:
    """Return the composite key that identifies and orders documents: the id (nulls last) and a hash of the text.

    Duplicate rows share a key, while different texts with the same id are distinct documents.
    """
    return [
        order_id(id_col),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
    ]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return the document key and the original row, nested in a ``row`` struct to avoid column name collisions."""
    return documents.select(*document_key_columns(), F.struct("*").alias("row"))


def sample_by_hash(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Deterministically sample about ``size`` rows by hashing ``key``; return all rows if there are at most ``size``."""
    return df.filter(
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(df.count(), 1))) < size
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so that it survives executor loss.

    Unlike a checkpoint, the result is compressed, supports column pruning, and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
