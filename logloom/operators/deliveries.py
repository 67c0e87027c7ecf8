"""Anonymisation of log files as they are delivered, with a dictionary that is kept between runs.

A user keeps one pseudonym on a host from run to run. The dictionary is a table with one folder for
each run that added users. It undoes the pseudonyms, so it belongs in a folder of its own, which the
readers of the anonymised lines cannot reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import SESSION_USER_PATTERN, is_session_start
from logloom.operators.anonymize import PSEUDONYM_PREFIX, anonymize_longest
from logloom.operators.numbering import number_in_groups

DICTIONARY_SCHEMA = "host string, user_name string, ordinal bigint, since string, run string"


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``host, user_name, ordinal, since, run, pseudonym``: the users known so far.

    ``since`` is the delivery in which the user first started a session. A missing folder is created.
    """
    spark.createDataFrame([], DICTIONARY_SCHEMA).write.mode("ignore").partitionBy("run").parquet(path)
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path).withColumn(
        "pseudonym", F.concat(F.lit(PSEUDONYM_PREFIX), F.col("ordinal").cast("string")))


def add_users(lines: DataFrame, path: str) -> None:
    """Add the session users of ``lines`` (``host, delivery, line``) that the dictionary lacks.

    They take the ordinals after those of their host's known users, by delivery and then by name.
    The new entries appear all at once, so a run that fails can be repeated.
    """
    known = read_dictionary(lines.sparkSession, path)
    # A line has one name or none. Taking them as a list matches each line once, and the few distinct rows
    # are found by hashing, while the least of many texts would need all of them sorted.
    names = F.regexp_extract_all("line", F.lit(SESSION_USER_PATTERN), F.lit(1))
    found = (lines.where(is_session_start("line", case_sensitive=True))
             .select("host", F.explode(names).alias("user_name"), "delivery").distinct()
             .groupBy("host", "user_name").agg(F.min("delivery").alias("since"))
             .join(known.select("host", "user_name"), ["host", "user_name"], "left_anti"))
    taken = known.groupBy("host").agg((F.max("ordinal") + 1).alias("taken"))
    numbered = number_in_groups(found, "host", ["since", "user_name"]).join(taken, "host", "left")
    ordinal = F.coalesce("taken", F.lit(0)) + F.col("position")
    (numbered.select("host", "user_name", ordinal.alias("ordinal"), "since", F.lit(uuid.uuid4().hex).alias("run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))


def anonymize_deliveries(lines: DataFrame, dictionary_path: str, output_path: str) -> None:
    """Rewrite newly delivered ``lines`` and add them to the table at ``output_path``.

    ``lines`` has ``line_id, host, delivery, line``, from one delivery or from several that have piled up;
    rows that share a ``line_id`` are copies. Deliveries are ordered by name. First their new users join the
    dictionary. Then every name known up to a line's own delivery is replaced, the longest first, so
    the result does not depend on how many deliveries a run takes. Output of other deliveries stays
    as it is, and that of the same delivery is replaced: running one again changes nothing.
    """
    add_users(lines, dictionary_path)
    dictionary = read_dictionary(lines.sparkSession, dictionary_path).drop("run").persist()
    (anonymize_longest(lines, dictionary, until="delivery")
     .select("line_id", "host", "line", "delivery")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(output_path))
    dictionary.unpersist()
