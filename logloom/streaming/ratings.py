"""Structured Streaming jobs over arriving rating lines and score requests."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.ratings import with_parsed_fields
from logloom.streaming.logs import _run


def ingest_rating_stream(stream: DataFrame, ratings_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = True) -> None:
    """Parse arriving rating lines into the ratings table and the quarantine.

    Two queries share the source, each with its own checkpoint and file sink, so each output
    receives every line exactly once across restarts.
    """
    parsed = with_parsed_fields(stream)
    outputs = [
        (parsed.where("valid").select("line_id", "user_id", "item_id", "rating"),
         ratings_path, checkpoint + "/ratings"),
        (parsed.where(~F.col("valid")).select("line_id", "file_name", "line"),
         quarantine_path, checkpoint + "/quarantine"),
    ]
    queries = []
    for rows, path, ckpt in outputs:
        writer = (rows.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", ckpt).outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    if available_now:
        for q in queries:
            _run(q)


def score_request_stream(stream: DataFrame, model_path: str, out_path: str, checkpoint: str,
                         available_now: bool = True) -> None:
    """Score arriving (user, item) requests with a saved ALS model into a Parquet table.

    The factor tables are static; each request joins them as it arrives. Requests naming an
    unseen user or item are dropped. The file sink writes each request once across restarts.
    """
    model = ALSModel.load(model_path)
    scored = model.transform(stream.select("request_id", "user_id", "item_id"))
    writer = (scored.select("request_id", "user_id", "item_id", "prediction")
              .writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
