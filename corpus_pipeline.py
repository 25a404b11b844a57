"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which holds the labels
and the benchmark. All but the last preserve their input columns. Null and empty texts, null ids, duplicate rows and
extra columns are handled as documented by each stage's operator; every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.llm import byte_bpe
from wavegrade.llm.batches import sanitize_text
from wavegrade.llm.corpus import Corpus, materialize, get_tokenizer_path
from wavegrade.llm.decontamination import drop_contaminated
from wavegrade.llm.line_dedup import drop_repeated_lines
from wavegrade.llm.near_duplicates import drop_near_duplicates
from wavegrade.llm.quality import drop_low_quality
from wavegrade.llm.queries import BYTE_VOCABULARY, MIN_QUALITY, train_quality_model
from wavegrade.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects."""
    return drop_low_quality(
        docs, train_quality_model(Corpus(spark, sf_dir)), MIN_QUALITY
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents that lose all their lines.

    ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning ``doc_id``, the token ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` records that the ids decode back to the text. On a mismatch the stage fails with the document's
    id, so a corrupt corpus is never written.
    """
    vocabulary = byte_bpe.read_vocabulary(get_tokenizer_path(BYTE_VOCABULARY))
    hashed_df = docs.select("doc_id", "text", F.md5(sanitize_text()).alias("text_md5"))
    decode_error = F.raise_error(
        F.format_string("the ids of document %s do not decode to its text", "doc_id")
    )
    return byte_bpe.encode(
        hashed_df, vocabulary, keep=["doc_id", "text_md5"], with_decoded=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.when(F.md5("decoded") == F.col("text_md5"), True)
        .otherwise(decode_error)
        .alias("round_trips"),
    )


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("encoding", encode),
]
# Line deduplication removes the lines a near-duplicate shares with its original, leaving only the edited lines as a
# short document that no longer matches anything. Deduplicating documents first drops the whole near-duplicate instead.
DOCUMENT_DEDUP_FIRST_STAGES = [STAGES[index] for index in (0, 2, 1, 3, 4)]


def run_pipeline(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Run the stages on the corpus documents, materializing each output as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into token ids."
    )
    parser.add_argument(
        "corpus", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--documents-first",
        action="store_true",
        help="drop near copies before repeated lines",
    )
    args = parser.parse_args()
    stages = DOCUMENT_DEDUP_FIRST_STAGES if args.documents_first else STAGES
    run_pipeline(build_session("corpus-pipeline"), args.corpus, stages).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
