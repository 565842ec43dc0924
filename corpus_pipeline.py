"""From raw documents to token ids, in five stages.

Each stage reads what the one before it wrote, so a stopped run loses one
stage at most, and no plan spans two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import documents, stored, tokenizer_file
from quire.llm.decontamination import contaminated
from quire.llm.language_id import UNDETERMINED, identify, train
from quire.llm.repeats import remove_repeats
from quire.llm.simhash import near_duplicates
from quire.llm.word_bpe import encode_documents


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have yet."""
    name = "key"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, or without letters if no language could be learned."""
    model = train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)
    return identify(docs, model).filter(known).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group; those without an id come last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("copy"))
    name = unused_name(docs)
    keyed = docs.withColumn(name, key)
    first = (near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"))
             .filter("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct())
    return keyed.join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what an earlier document already says. A character that a cut splits is replaced."""
    left = remove_repeats(docs, columns=[c for c in docs.columns if c != "text"])
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    # Documents without an id are told apart by their text.
    name = unused_name(docs)
    keyed = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    found = contaminated(keyed.select(F.col(name).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias(name)).distinct(), name, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_copies),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
