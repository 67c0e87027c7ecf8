"""Message templates learned from the logs: fixed words stay, words that vary become a mark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\[\]\x20\x09-\x0D]+"
VARIABLE = "<*>"
MIN_LINES = 10
MIN_SHARE = 0.05


def learn_templates(messages: DataFrame, min_lines: int = MIN_LINES, min_share: float = MIN_SHARE) -> DataFrame:
    """``template, n_lines, n_hosts, first_seen`` of ``host, message, event_time`` rows.

    Messages with the same first word and number of words form a group. Besides the first word, a word
    without digits is fixed if at least ``min_lines`` and ``min_share`` of the group's messages have it at
    its place. Messages without words are left out.

    Tasks first merge messages that are equal but for words with digits; what follows sees each such
    form once, with its number of lines.
    """
    words = F.regexp_extract_all("message", F.lit(WORD), F.lit(0))
    masked = F.transform("words", lambda word, place: F.when(
        (place > 0) & word.rlike("[0-9]"), VARIABLE).otherwise(word))
    forms = (messages.select("host", "event_time", words.alias("words")).where(F.size("words") > 0)
             .groupBy("host", masked.alias("words"))
             .agg(F.count("*").alias("n_lines"), F.min("event_time").alias("first_seen"))
             .withColumns({"first": F.get("words", F.lit(0)), "size": F.size("words")}))
    group = ["first", "size"]
    counts = (forms.select(*group, "n_lines", F.posexplode("words").alias("place", "word"))
              .groupBy(*group, "place", "word").agg(F.sum("n_lines").alias("n_word")))
    # Every message has one first word, so its count is that of the group.
    totals = counts.where("place = 0").select(*group, F.col("n_word").alias("n_group"))
    fixed = (counts.where((F.col("place") > 0) & (F.col("word") != VARIABLE) & (F.col("n_word") >= min_lines))
             .join(totals, group).where(F.col("n_word") >= min_share * F.col("n_group"))
             .groupBy(*group).agg(F.collect_set(F.concat_ws(" ", "place", "word")).alias("fixed")))

    def kept(word: Column, place: Column) -> Column:
        known = F.array_contains("fixed", F.concat_ws(" ", place, word))
        return F.when((place == 0) | F.coalesce(known, F.lit(False)), word).otherwise(VARIABLE)

    return (forms.join(fixed, group, "left")
            .select("host", "n_lines", "first_seen", F.array_join(F.transform("words", kept), " ").alias("template"))
            .groupBy("template").agg(F.sum("n_lines").alias("n_lines"), F.count_distinct("host").alias("n_hosts"),
                                     F.min("first_seen").alias("first_seen")))
