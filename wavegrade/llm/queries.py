"""Predefined queries that each apply one operator, with production parameters, to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavegrade.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    filter_rules,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    pieces,
    quality,
    secret_scan,
    source_divergence,
    token_counts,
    top_k,
)
from wavegrade.llm.corpus import Corpus, get_tokenizer_path
from wavegrade.llm.language_model import train_language_model
from wavegrade.llm.tokenizer_json import read_tokenizer

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.3


def _sha256_concat(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts.cast("array<string>"), separator), 256)


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from model training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(corpus: Corpus) -> quality.QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = (
        corpus.labels()
        .filter(~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").alias("label"))
    )
    return quality.train_quality_model(corpus.documents(), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    corpus = Corpus(spark, folder)
    return quality.score_quality(
        corpus.documents(), train_quality_model(corpus)
    ).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in each document. The digest covers the full-match spans of the rule-based detectors."""
    documents = Corpus(spark, folder).documents()
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(documents)
    )

    def format_spans(*kinds: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind.isin(*kinds))
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )

    return secret_scan.find_secrets(documents, model, with_names=True).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_BASED_KINDS
        ),
        _sha256_concat(format_spans(*secret_scan.RULE_BASED_KINDS), ",").alias(
            "base_sha256"
        ),
        F.array_join(format_spans(*secret_scan.SECRET_KINDS), ",").alias("spans"),
        F.size(format_spans("random")).cast("long").alias("n_random"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = byte_bpe.read_vocabulary(get_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.encode(
        Corpus(spark, folder).documents(), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_concat(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    model = token_counts.read_piece_model(get_tokenizer_path(PIECE_MODEL))
    return token_counts.count_tokens(
        Corpus(spark, folder).documents(), model, [CONTEXT_TOKENS]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("fitting_chars")[0].alias("fitting_chars"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product of the quantized vectors."""
    vectors = (
        Corpus(spark, folder)
        .embeddings()
        .select("vec_id", top_k.quantize(F.col("embedding")).alias("vector"))
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item, and summarize the matched words and items."""
    corpus = Corpus(spark, folder)
    return decontamination.find_benchmark_overlaps(
        corpus.documents(), corpus.benchmark()
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_concat(F.col("item_ids"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep in each class."""
    return near_duplicates.find_near_duplicate_classes(
        Corpus(spark, folder).documents()
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return line_dedup.dedup_lines(
        Corpus(spark, folder).documents().select("doc_id", "text")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page, using a text model trained on the documents' known languages."""
    corpus = Corpus(spark, folder)
    return language_id.identify_languages(
        corpus.pages(), train_language_model(corpus.documents())
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on a sample of the documents, excluding the holdout set.
    """
    corpus = Corpus(spark, folder)
    model = train_language_model(corpus.documents().filter(~held_out(F.col("doc_id"))))
    documents = language_id.identify_document_languages(corpus.documents(), model)
    combined = documents.unionByName(
        language_id.identify_languages(corpus.pages(), model), allowMissingColumns=True
    )
    return combined.select("doc_id", "page_id", *documents.columns[1:])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack document pieces into as few 2048-token sequences as possible and return each piece's placement."""
    tokenizer = read_tokenizer(get_tokenizer_path(PACKING_TOKENIZER))
    doc_pieces = pieces.split_into_pieces(
        Corpus(spark, folder).documents(), tokenizer, SEQUENCE_TOKENS, END_ID
    )
    return packing.place_pieces(
        doc_pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents removed per source by every ordering of five filters, and how many are good or toxic.

    The filters drop short texts (A), repetitive texts (B), texts with excess uppercase (C), texts with symbols (D),
    and exact duplicates after the first occurrence (E).
    """
    corpus = Corpus(spark, folder)
    words = F.col("words")
    flagged = corpus.documents().select(
        "doc_id", "source", "text", filter_rules.split_on_whitespace().alias("words")
    )
    flagged = flagged.select(
        "doc_id",
        "source",
        filter_rules.is_short(words).alias("A"),
        filter_rules.is_repetitive(words).alias("B"),
        filter_rules.has_excess_uppercase().alias("C"),
        filter_rules.has_symbols().alias("D"),
        filter_rules.text_digest().alias("digest"),
    )
    label_aggs = F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(
        F.col("toxic") == 1
    ).alias("toxic")
    labels = corpus.labels().groupBy("doc_id").agg(*label_aggs)
    return filter_audit.audit_filters(
        filter_rules.flag_duplicates(flagged, F.col("digest"), "E").join(
            labels, "doc_id", "left"
        ),
        {name: F.col(name) for name in "ABCDE"},
        part=F.col("source"),
        labels={name: F.col(name) for name in ("good", "toxic")},
        separator="",
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergences within each language, and each source's ten most distinctive terms."""
    return source_divergence.audit_sources(Corpus(spark, folder).documents())
