"""From raw documents to packed training sequences, in five stages.

Documents without a recognisable language go, one document of each group of near-duplicates stays,
passages that recur are cut out, secrets are masked, and the rest is packed. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.hot_keys import small_side
from logloom.llm.languages import UNKNOWN, held_out, identify_languages, learn_languages
from logloom.llm.near_duplicates import near_duplicates
from logloom.llm.packing import pack_documents
from logloom.llm.repeated_passages import remove_repeated
from logloom.llm.secret_scan import redact_secrets
from logloom.llm.vocabularies import vocabulary_path
from logloom.session import materialize
from logloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and those without letters."""
    languages = learn_languages(docs.where(~held_out()))
    row = F.struct(*docs.columns).alias("doc_id")
    return (identify_languages(docs.select(row, "text"), languages)
            .where(F.col("lang_pred") != UNKNOWN).select("doc_id.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles overlap by 80%: that with the smallest id.

    Rows are told apart by a hash of their id and text, as ids may repeat or be null; of rows equal in
    both, one stays. A row without an id stays only if its group has no row with one. Only the keys of
    rows that go are joined to the texts.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    keys = materialize(groups.join(docs.select(key, "doc_id").distinct(), "key"), "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    chosen = keys.groupBy("component_id").agg(first).select("first.key")
    dropped = materialize(keys.select("key").join(chosen, "key", "left_anti"), "dropped-documents")
    repeated = keys.where("n_rows > 1").select("key")

    rows = docs.select(key, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")).join(
        small_side(dropped), "key", "left_anti")
    if not repeated.isEmpty():
        copies = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        rows = rows.join(repeated, "key", "left_anti").unionByName(copies)
    return rows.select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that recur; a text without any stays as it is, one that is all passages goes."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))
    changed = F.col("n_removed") > 0
    return (remove_repeated(packed).where("n_removed = 0 OR n_removed < n_words")
            .select("doc_id", F.when(changed, F.col("kept")).otherwise(F.col("text")).alias("text"),
                    changed.alias("<changed>"), "others.*")
            .withColumn("n_chars", F.when(F.col("<changed>"), F.char_length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(*(F.col(f"`{name}`") for name in docs.columns)))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; everything else stays."""
    return (redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a sequence of 2048 tokens."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
