"""Corpus jobs over the tables of one folder: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (alignment, contamination, language_model, lines, mixing, neighbours, quality, simhash, substrings,
                          tokens, urls, whitening)

#: Rules for crawled pages: the longest one that fits decides.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: From this quality score on, a document counts as good.
GOOD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return _tokenizer_file("byte_bpe_50k.json", folder).decode()


def _tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.search_index(neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.plan_mix(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur more than once."""
    return substrings.remove_repeated_passages(table(spark, tables_dir, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like the ones labelled as good."""
    good = table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return language_model.score_likeness(table(spark, tables_dir, "documents"), good)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without runs of three lines or 20 words or more that occurred earlier."""
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the address rules allow."""
    return urls.judge_urls(table(spark, tables_dir, "pages"), urls.rule_table(spark, URL_RULES))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, and read back where each one starts."""
    return encode_documents(table(spark, tables_dir, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    return tokens.read_tokens(tokens.write_tokens(docs, tokenizer_definition()), with_ids=False).drop("ids")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return contamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_model(docs: DataFrame, tables_dir: str) -> quality.QualityModel | None:
    """Learned from the labelled documents that are not held out."""
    labels = table(docs.sparkSession, tables_dir, "labels").filter(~held_out())
    return quality.fit_quality(docs, labels.withColumnRenamed("quality", "label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score and the class that it means."""
    docs = table(spark, tables_dir, "documents")
    return (quality.score_quality(docs.select("doc_id", "text"), quality_model(docs, tables_dir))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the sentence-piece tokenizer meet in each document."""
    aligned = alignment.align_tokens(table(spark, tables_dir, "documents"), tokenizer_definition(), _tokenizer_file("piece_bpe_32k.model"))
    return alignment.describe_alignment(aligned, alignment.count_links(aligned))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, one per row, of entries rounded down to steps of 1/64.

    The steps are whole numbers from a million on, so counts, sums and each row's ``deviation`` (its squared distance from the
    mean, times the squared number of rows) are exact; a deviation beyond 64 bits is NULL.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = whitening.usable_vectors(table(spark, tables_dir, "embeddings")).select("vec_id", steps.alias("embedding"))
    model = whitening.fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*(F.lit(int(s)).cast("long") for s in model.sums))
    square = F.aggregate(F.zip_with("embedding", sums, lambda x, s: F.expr(f"{model.count}L") * x - s), F.lit(0).cast("long"),
                         lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(x)) for x in model.explained))
    return (whitening.whiten(vectors, model).select("vec_id", square.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))
