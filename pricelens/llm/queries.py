"""The operators applied to whole tables of a folder.

Each function takes (spark, folder), where the folder holds ``documents``,
``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import chat, collocations, exact_dup, language, licenses, mixing, near_dup, packing, quality
from pricelens.llm import resampling, suffix_model, toxicity
from pricelens.llm.sampling import id_remainder

#: Scores from here on count as toxic.
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 3, 1 and 2 takes."""
    rows, parts = mixing.mix(table(spark, folder, "documents"))
    taken = parts.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = near_dup.near_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1,024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    groups = exact_dup.exact_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from two of three folds; the third is for measuring."""
    return toxicity.learn(docs, labels, id_remainder(3) != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out for measuring."""
    docs = table(spark, folder, "documents")
    network = language.learn(docs, id_remainder(5) != 0)
    found = docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), network.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", "p.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    base, more = F.col("phrases.label"), F.col("notices.label")
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    best = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, more)).alias("labels"),
        best.alias("score"),
        "notices",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    return quality.quality(table(spark, folder, "documents"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a fifth is held out."""
    return suffix_model.score_texts(table(spark, folder, "documents"), id_remainder(5) != 1)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents most like the benchmark texts, ranked."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))
