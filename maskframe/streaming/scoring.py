"""Presence scores for images as they arrive, from a model that was fitted and saved earlier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.models import classify
from maskframe.plans.lake import Lake
from maskframe.plans.training import save_presence_model
from maskframe.session import scratch_path
from maskframe.sources import files as fl
from maskframe.sources import ingest
from maskframe.streaming.jobs import read_stored, stream_table

SCORES = "path string, id string, prob double"


def presence_scores(files: DataFrame, model: PipelineModel, size: int = ingest.SIZE) -> DataFrame:
    """``path, id, prob`` of the usable test images in a listing, be it a table or a stream."""
    decoded = fl.decoded(fl.png_files(files, split="test", kind="image").select("path", "id", "content"))
    usable = decoded.where(F.col("ok") & (F.col("height") == size) & (F.col("width") == size))
    return classify.predict_presence(model, usable.select("path", "id", raster.scale("grey", "maxval").alias("image"))).select("path", "id", "prob")


def score_arriving_images(spark: SparkSession, root: str, model_path: str | None = None, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """``id, prob`` of every test image, scored as a stream with the saved model at ``model_path``.

    Without a path a first job fits the model on all samples and saves it; the stream only ever loads it.
    Scores are appended to ``out`` exactly once per file.  Ids without a depth row, and labelled ones, are
    left out when the scores are read, so a depth that comes later than its image still counts.
    """
    out = out or scratch_path(spark, "presence_scores")
    model = PipelineModel.load(model_path or save_presence_model(spark, root))
    query = (presence_scores(stream_table(spark, root, "image_files"), model).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint or out + "_checkpoint").trigger(availableNow=True).start(out))
    query.awaitTermination()
    lake = Lake(spark, root)
    # A name can only repeat under nested folders; the file with the greatest path counts.
    scores = read_stored(spark, out, SCORES).groupBy("id").agg(F.max_by("prob", "path").alias("prob"))
    return scores.join(ingest.test_ids(lake.annotations, lake.depths).select("id"), "id", "left_semi")
