"""Streaming and incremental jobs: decode files as they land, follow training logs, score maps.

Every job keeps its progress in a checkpoint folder under the shared work folder (or a folder
the caller names), so a stopped job resumes where it left off:

* File sinks with a checkpoint are exactly-once: a restarted query neither loses nor repeats files.
* ``foreachBatch`` merges keep distinct keyed rows (log rows, scored maps) in a versioned table: a merge
  writes the whole new state and switches to it last.  A replayed batch adds nothing and a killed merge
  leaves the state before it.  What users read is derived from that one table, so no part can lag behind.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.functions.resize import resize
from maskframe.operators import history, predictions, scoring
from maskframe.plans.lake import Lake
from maskframe.session import scratch_path, work_dir
from maskframe.sources import files as fl
from maskframe.sources import sinks
from maskframe.sources.tables import depth_by_id, labelled_ids, read_table, table_path
from maskframe.sources.versions import VersionedTable, exists, file_system


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the data set read as a file stream (a folder of files, or one file in ``root``)."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that appends are written to; empty while nothing is there or a first write was cut off."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _append_new(batch: DataFrame, path: str, keys: list[str], schema: str) -> None:
    """Appends the rows of ``batch`` whose ``keys`` are not stored at ``path`` yet (idempotent)."""
    stored = read_stored(batch.sparkSession, path, schema).select(*keys)
    batch.dropDuplicates(keys).join(stored, keys, "left_anti").write.mode("append").parquet(path)


def _merge(table: VersionedTable, rows: DataFrame, keys: list[str]) -> int:
    """Adds the rows whose ``keys`` the table lacks; returns the new version."""
    return table.write(table.read().unionByName(rows).dropDuplicates(keys))


LOG_SCHEMA = "run_id bigint, epoch int, loss double, val_loss double, acc double, val_acc double, logged_at timestamp"
MAPS_SCHEMA = "run_id bigint, id string, h1 bigint, h2 int, matched_compat int, matched_standard int"
FILES_SCHEMA = "path string, id string, kind string, height int, width int, maxval int, grey array<int>"
REJECTED_SCHEMA = "path string, id string, kind string"
SAMPLES_SCHEMA = "id string, z int, height int, width int, image array<double>, mask array<int>"
DECODED_SCHEMA = ("path string, id string, split string, kind string, height int, width int, "
                  "pixels array<double>")


# --- decoded files -------------------------------------------------------------------------


def decode_stream(files: DataFrame) -> DataFrame:
    """Decoded rasters of valid PNG files under the role folders (works on streams and tables)."""
    roles = fl.png_files(files).select("path", "id", "split", "kind", "content")
    dec = fl.decoded(roles).where("ok")
    is_mask = F.col("kind") == "mask"
    keep = ~is_mask | raster.is_binary("grey", "maxval")
    pixels = F.when(is_mask, F.transform(raster.to_mask("grey", "maxval"), lambda v: v.cast("double"))) \
        .otherwise(raster.scale("grey", "maxval"))
    return dec.where(keep).select("path", "id", "split", "kind", "height", "width", pixels.alias("pixels"))


def stream_ingest_images(spark: SparkSession, root: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Decodes image and mask files as a stream into a Parquet table; returns the table."""
    out = out or scratch_path(spark, "decoded_files")
    checkpoint = checkpoint or out + "_checkpoint"
    q = (decode_stream(stream_table(spark, root, "image_files"))
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return read_stored(spark, out, DECODED_SCHEMA)


# --- training logs -------------------------------------------------------------------------


def log_table(spark: SparkSession, path: str) -> VersionedTable:
    """The distinct log rows that have arrived."""
    return VersionedTable(spark, path, LOG_SCHEMA)


def merge_history_batch(batch: DataFrame, table: VersionedTable) -> int:
    """Merges one batch of log rows; a row that is stored already changes nothing."""
    columns = ["run_id", "epoch", *history.METRICS, "logged_at"]
    return _merge(table, batch.select(*columns), columns)


def stream_run_history(spark: SparkSession, root: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Follows the training log as a stream and keeps the cleaned per-epoch history table."""
    out = out or scratch_path(spark, "history")
    checkpoint = checkpoint or out + "_checkpoint"
    table = log_table(spark, out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_history_batch(batch, table)

    q = (stream_table(spark, root, "run_history").writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return history.clean_history(table.read()).select("run_id", "epoch", *history.METRICS, "logged_at", "replays")


# --- probability-map scores ----------------------------------------------------------------


def map_scores(maps: DataFrame, samples: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per stored map row: ``run_id, id, h1, h2`` and its image scores against the sample mask."""
    rows = predictions.map_rows(maps)
    truth = samples.select("id", F.col("height").alias("_th"), F.col("width").alias("_tw"),
                           F.col("mask").alias("truth"))
    j = rows.join(truth, "id")
    pairs = j.select("run_id", "id", "h1", "h2", F.col("_th").alias("height"), F.col("_tw").alias("width"),
                     "truth", resize(F.col("probs"), "height", "width", "_th", "_tw").alias("prob"))
    stats = scoring.with_image_scores(scoring.pair_stats(pairs, threshold, keys=("id", "run_id", "h1", "h2")))
    return stats.select("run_id", "id", "h1", "h2", "matched_compat", "matched_standard")


def score_table(spark: SparkSession, path: str) -> VersionedTable:
    """The scores of all distinct maps that have arrived; see ``image_table`` for the table of pairs."""
    return VersionedTable(spark, path, MAPS_SCHEMA)


def merge_map_batch(batch: DataFrame, samples: DataFrame, table: VersionedTable, threshold: float = 0.5) -> int:
    """Scores one delivery of maps and merges it; returns the new version of ``table``."""
    return _merge(table, map_scores(batch, samples, threshold), ["run_id", "id", "h1", "h2"])


def image_table(maps: DataFrame) -> DataFrame:
    """``run_id, id, score_compat, score_standard`` of all pairs that one map was delivered for.

    A pair with two different maps is in conflict and has no row.
    """
    pairs = maps.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("_maps"), F.min("matched_compat").alias("_c"), F.min("matched_standard").alias("_s"))
    return pairs.where("_maps = 1").select("run_id", "id", (F.col("_c") / 10.0).alias("score_compat"), (F.col("_s") / 10.0).alias("score_standard"))


def version_totals(table: VersionedTable, versions: list[int] | None = None) -> DataFrame:
    """``run_totals`` of the given (default: all) versions of a score table, with the ``version``."""
    numbers = table.versions() if versions is None else versions
    parts = [run_totals(image_table(table.read(v))).select(F.lit(v).alias("version"), "*") for v in numbers]
    return reduce(DataFrame.unionAll, parts) if parts else run_totals(image_table(table.read())).select(F.lit(0).alias("version"), "*")


def run_totals(image_table: DataFrame) -> DataFrame:
    g = image_table.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(F.round(F.col("score_compat") * 10)).alias("_c"),
        F.sum(F.round(F.col("score_standard") * 10)).alias("_s"),
    )
    return g.select("run_id", F.col("images").cast("long"),
                    (F.col("_c") / (F.col("images") * 10.0)).alias("score_compat"),
                    (F.col("_s") / (F.col("images") * 10.0)).alias("score_standard"))


def stream_score_maps(spark: SparkSession, root: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Scores probability maps as they arrive and returns each run's running validation score."""
    out = out or scratch_path(spark, "image_scores")
    checkpoint = checkpoint or out + "_checkpoint"
    table = score_table(spark, out)
    # Masks are decoded once, not for every micro-batch.
    samples = sinks.write_table(Lake(spark, root).samples.select("id", "height", "width", "mask"), "score_masks")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_map_batch(batch, samples, table)

    q = (stream_table(spark, root, "prob_maps").writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return run_totals(image_table(table.read()))


def upsert_run_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the delivered maps into the score table at ``out`` and returns its pairs."""
    lake = Lake(spark, root)
    table = score_table(spark, out or scratch_path(spark, "run_scores"))
    merge_map_batch(lake.table("prob_maps"), lake.samples.select("id", "height", "width", "mask"), table)
    return image_table(table.read())


# --- incremental ingest --------------------------------------------------------------------


def ingest_increment(spark: SparkSession, files: DataFrame, annotations: DataFrame, depths: DataFrame,
                     state: str, size: int = 101) -> None:
    """One restartable ingest run over the files that have arrived so far.

    ``state`` holds ``decoded`` (valid rasters by path), ``rejected`` (bad files by path) and
    ``samples`` (written samples by id).  Each step appends only rows whose key is not stored,
    so a run interrupted anywhere can simply be run again.
    """
    work_dir(spark)
    decoded_path = os.path.join(state, "decoded")
    rejected_path = os.path.join(state, "rejected")
    samples_path = os.path.join(state, "samples")
    arrived = fl.png_files(files).where(F.col("split") == "train").select("path", "id", "kind", "content")
    done = read_stored(spark, decoded_path, FILES_SCHEMA).select("path").unionAll(read_stored(spark, rejected_path, REJECTED_SCHEMA).select("path"))
    arrived = arrived.join(done, "path", "left_anti")
    ids = labelled_ids(annotations)
    # Files are decoded as they arrive; the labelled-id restriction is applied to samples below, so
    # it needs no join on the raw bytes, and a file labelled later is already decoded.
    dec = fl.decoded(arrived)
    # Decoding is the expensive step: keep this run's decoded files once for both outputs.
    dec = dec.withColumn("_good", F.coalesce(
        F.col("ok") & ((F.col("kind") == "image") | raster.is_binary("grey", "maxval"))
        & (F.col("height") == size) & (F.col("width") == size), F.lit(False)))
    dec = dec.checkpoint(eager=True)
    good = dec.where("_good").select("path", "id", "kind", "height", "width", "maxval", "grey")
    bad = dec.where(~F.col("_good")).select("path", "id", "kind")
    _append_new(good, decoded_path, ["path"], FILES_SCHEMA)
    _append_new(bad, rejected_path, ["path"], REJECTED_SCHEMA)
    # Only ids that are no sample yet are put together; what earlier runs finished is not joined again.
    finished = read_stored(spark, samples_path, SAMPLES_SCHEMA).select("id")
    stored = read_stored(spark, decoded_path, FILES_SCHEMA).join(finished, "id", "left_anti")
    img = stored.where(F.col("kind") == "image").select(
        "id", "height", "width", raster.scale("grey", "maxval").alias("image"))
    msk = stored.where(F.col("kind") == "mask").select(
        "id", F.col("height").alias("_mh"), F.col("width").alias("_mw"), raster.to_mask("grey", "maxval").alias("mask"))
    both = img.join(msk, "id").join(ids, "id", "left_semi")
    both = both.where((F.col("height") == F.col("_mh")) & (F.col("width") == F.col("_mw")))
    rows = both.join(depth_by_id(depths), "id", "left").select("id", "z", "height", "width", "image", "mask")
    _append_new(rows, samples_path, ["id"], SAMPLES_SCHEMA)


def incremental_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingests the labelled set in arrival order, one run per arrival month; returns the sample table,
    equal to a full ingest."""
    state = state or scratch_path(spark, "incremental_ingest")
    lake = Lake(spark, root)
    files = lake.image_files
    month = F.date_trunc("month", "modification_time")
    for (cutoff,) in files.select(month.alias("m")).distinct().orderBy("m").collect():
        arrived = files.where(F.col("modification_time") < F.add_months(F.lit(cutoff), 1))
        ingest_increment(spark, arrived, lake.annotations, lake.depths, state)
    return read_stored(spark, os.path.join(state, "samples"), SAMPLES_SCHEMA)
