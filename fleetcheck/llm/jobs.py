"""The operators of this package over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcheck.llm import (
    credentials,
    decontamination,
    html_text,
    language,
    line_dedup,
    packing,
    phrases,
    quality,
    similar_sets,
    simhash,
    storage,
    token_files,
    vector_codes,
    vector_search,
)
from fleetcheck.llm.labels import held_out
from fleetcheck.llm.word_ids import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every saved web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind, and where they stand.

    `spans` lists kind:start:end of all secrets, and `base_sha256` is the
    SHA-256 of those found by fixed patterns alone, both joined by commas.
    """
    found = credentials.find_secrets(_table(spark, folder, "documents"), tokenizer_file())

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and list what those files hold."""
    path = f"{storage.new_folder(spark)}/tokens"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).drop("ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand inside passages of the benchmark."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's whole text."""
    return language.predict_languages(_table(spark, folder, "documents"), language.vocabulary_pieces())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it reaches 0.7."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier line exactly or nearly."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def short_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codebook entries, and what the code leaves out."""
    return vector_codes.vector_codes(_table(spark, folder, "embeddings"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share 90 % of their word triples."""
    return similar_sets.similar_documents(_table(spark, folder, "documents"))
