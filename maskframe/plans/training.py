"""Model jobs: presence classifiers on raw pixels, the per-pixel segmenter, and whole pipelines.

Splits are by ``id`` (both mirrored copies fall on the same side); the segmentation job splits
before augmenting, as its validation scores require.  Jobs that predict take the path of a saved model;
only without one do they fit their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.functions import raster
from maskframe.functions.resize import resize
from maskframe.models import classify, segment
from maskframe.operators import augment, pixels, presence, scoring, splits
from maskframe.plans.lake import Lake
from maskframe.session import scratch_path
from maskframe.sources import sinks

SEED = 1337
TARGET = 128


def _labelled(lake: Lake) -> DataFrame:
    """Mirrored sample images with presence labels: ``id, variant, height, width, label, image``."""
    p = lake.profiled.select("id", "height", "width", "image", F.col("presence").alias("label"))
    return augment.mirrored(p, ["image"])


def _random_sides(lake: Lake, seed: int = SEED) -> DataFrame:
    return splits.random_split(lake.samples, seed)


def _report(scored: DataFrame) -> DataFrame:
    rows = scored.select(F.lit(0).cast("long").alias("run_id"), "id", "variant", "prob",
                         F.col("label").cast("int"), F.col("prediction").cast("int"))
    return presence.report(rows).drop("run_id")


def _sides(lake: Lake, rows: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The rows of training ids and those of held-out ids."""
    sides = _random_sides(lake, seed)
    return tuple(rows.join(sides.where(F.col("split") == side).select("id"), "id", "left_semi") for side in ("train", "test"))


def save_presence_model(spark: SparkSession, root: str, path: str | None = None, train_ids: DataFrame | None = None, c: float = 1.0) -> str:
    """Fits the logistic presence model on all samples, or on ``train_ids``, and saves it; returns its path."""
    rows = _labelled(Lake(spark, root))
    path = path or scratch_path(spark, "presence_model")
    classify.fit_logistic(rows if train_ids is None else rows.join(train_ids, "id", "left_semi"), c).write().save(path)
    return path


def train_logistic(spark: SparkSession, root: str, train_ids: DataFrame | None = None, c: float = 1.0,
                   model_out: str | None = None, report_out: str | None = None) -> DataFrame:
    """Fits L2 logistic regression on raw pixels, saves it and scores every sample and mirror.

    Training rows default to all samples.  The written per-class report is on ids that its model never
    saw: those outside ``train_ids``, or by default a random fifth, for which a second model is fitted
    on the rest.
    """
    lake = Lake(spark, root)
    rows = sinks.write_table(_labelled(lake), "labelled_images")
    train = rows.join(train_ids, "id", "left_semi") if train_ids is not None else rows
    model = classify.fit_logistic(train, c)
    model.write().save(model_out or scratch_path(spark, "logistic_model"))
    if train_ids is not None:
        held_out = classify.predict_presence(model, rows.join(train_ids, "id", "left_anti"))
    else:
        fitted, others = _sides(lake, rows)
        held_out = classify.predict_presence(classify.fit_logistic(fitted, c), others)
    sinks.write_table(held_out.select("id", "variant", "label", "prob", "prediction"), "logistic_holdout", report_out and report_out + "_rows")
    sinks.write_table(_report(held_out), "logistic_report", report_out)
    return classify.predict_presence(model, rows).select("id", "variant", "prob", F.col("prediction").cast("int"))


def train_kernel_svm(spark: SparkSession, root: str, components: int = 512, seed: int = SEED) -> DataFrame:
    """Fits the RBF-kernel SVM (random Fourier features, C = 1, gamma = 1/features) on the train
    side and returns holdout predictions with decision scores."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    sides = _random_sides(lake, seed)
    train = rows.join(sides.where(F.col("split") == "train"), "id", "left_semi")
    test = rows.join(sides.where(F.col("split") == "test"), "id", "left_semi")
    d_in = int(rows.select(F.max(F.size("image"))).first()[0])
    model = classify.fit_kernel_svm(train, d_in, components, seed=seed)
    out = classify.predict_kernel_svm(model, test, d_in, components, seed=seed)
    return out.select("id", "variant", F.col("label").cast("int"), "score", "prediction")


def train_neural_classifier(spark: SparkSession, root: str, epochs: int = 5, batch: int = 200,
                            seed: int = SEED) -> DataFrame:
    """Small neural presence classifier: five epochs, batches of 200, the last tenth of the
    training ids (by id) held out for validation.  Returns per-row probabilities and sides."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    sides = _random_sides(lake, seed)
    train_ids = sides.where(F.col("split") == "train")
    tail = splits.tail_holdout(train_ids, "id", 0.1)
    fit_rows = rows.join(tail.where(F.col("split") == "train"), "id", "left_semi")
    model, _ = classify.fit_neural(fit_rows, epochs=epochs, batch=batch, seed=seed)
    role = sides.join(tail.select("id", F.col("split").alias("_fit")), "id", "left").select(
        "id", F.when(F.col("split") == "test", "holdout").when(F.col("_fit") == "valid", "valid")
        .otherwise("train").alias("role"))
    out = classify.predict_neural(model, rows).join(role, "id")
    return out.select("id", "variant", "role", F.col("label").cast("int"), "prob", "prediction")


def _presence_model(lake: Lake, rows: DataFrame, model_path: str | None, seed: int) -> PipelineModel:
    """The saved model at ``model_path``, or one fitted on the training side."""
    return PipelineModel.load(model_path) if model_path else classify.fit_logistic(_sides(lake, rows, seed)[0])


def predict_labels(spark: SparkSession, root: str, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Hard 0/1 presence class for each holdout image, from a saved model or one fitted on the rest."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    model = _presence_model(lake, rows, model_path, seed)
    return classify.predict_presence(model, _sides(lake, rows, seed)[1]).select("id", "variant", F.col("label").cast("int"), "prediction")


def predict_probabilities(spark: SparkSession, root: str, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """One presence probability per holdout and test image, from a saved model or one fitted on the rest."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    model = _presence_model(lake, rows, model_path, seed)
    holdout = _sides(lake, rows, seed)[1].where(F.col("variant") == "orig").select("id", "image", F.lit("holdout").alias("set"))
    test = lake.test_samples.select("id", "image", F.lit("test").alias("set"))
    return classify.predict_presence(model, holdout.unionByName(test)).select("id", "set", "prob")


def compare_classifiers(spark: SparkSession, root: str, seed: int = SEED, components: int = 512,
                        out: str | None = None) -> DataFrame:
    """Fits logistic regression, the kernel SVM and the neural network on one training side and reports
    each on the same held-out images.

    Writes ``model, id, variant, label, prediction`` for every held-out image and mirror first; the report is
    made from that table.  If all training labels are equal, every model predicts that label.
    """
    lake = Lake(spark, root)
    rows = sinks.write_table(_labelled(lake), "labelled_images")
    train, test = _sides(lake, rows, seed)
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        constant = F.lit(labels[0] if labels else 0)
        found = {name: test.withColumn("prediction", constant) for name in ("logistic", "rbf_svm", "neural")}
    else:
        size = train.select(F.size("image").alias("n")).first()["n"]
        machine = classify.fit_kernel_svm(train, size, components, seed=seed)
        network, _ = classify.fit_neural(train, seed=seed)
        found = {"logistic": classify.predict_presence(classify.fit_logistic(train), test),
                 "rbf_svm": classify.predict_kernel_svm(machine, test, size, components, seed=seed),
                 "neural": classify.predict_neural(network, test)}
    parts = [df.select(F.lit(name).alias("model"), "id", "variant", F.col("label").cast("int"), F.col("prediction").cast("int")) for name, df in found.items()]
    predictions = sinks.write_table(reduce(DataFrame.unionAll, parts), "classifier_predictions", out)
    return presence.report(predictions.withColumnRenamed("model", "run_id")).withColumnRenamed("run_id", "model")


def cross_validate_presence(spark: SparkSession, root: str, folds: int = 5, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Salt probability of every sample by a model that never saw it, from its pixels alone and with its depth.

    Returns ``id, features, fold, label, prob`` with ``features`` either ``pixels`` or ``pixels_depth``, and writes
    ``features, rows, log_loss, accuracy`` over all samples, which tells whether depth helps.
    """
    images = Lake(spark, root).profiled.select("id", "z", "height", "width", "image", "coverage_class", F.col("presence").alias("label"))
    images = sinks.write_table(images, "profiled_images")  # dealing folds reads the ids several times
    rows = sinks.write_table(augment.mirrored(images.join(splits.folds(images, folds, seed), "id"), ["image"]), "folded_images")
    parts = [part.withColumn("features", F.lit(name)) for name, depth in (("pixels", False), ("pixels_depth", True))
             for part in classify.cross_validated(rows, folds, depth)]
    scored = sinks.write_table(reduce(DataFrame.unionAll, parts).select("id", "features", "fold", "label", "prob"), "cross_validated")
    answers = scored.where("prob is not null").select(F.col("features").alias("run_id"), "label", "prob", (F.col("prob") > 0.5).cast("int").alias("prediction"))
    summary = presence.log_loss(answers).join(presence.accuracy(answers).select("run_id", "accuracy"), "run_id")
    sinks.write_table(summary.withColumnRenamed("run_id", "features"), "cross_validation", out)
    return scored


def model_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fits, saves and reloads a presence model; returns both models' probabilities per row."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    model = classify.fit_logistic(rows, max_iter=50)
    path = path or scratch_path(spark, "roundtrip_model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = classify.predict_presence(model, rows).select("id", "variant", F.col("prob").alias("prob_fitted"))
    b = classify.predict_presence(loaded, rows).select("id", "variant", F.col("prob").alias("prob_loaded"))
    return a.join(b, ["id", "variant"]).withColumn("same", F.col("prob_fitted") == F.col("prob_loaded"))


def presence_classification(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Whole classification job: label, mirror, split by id, fit on raw pixels, report the holdout."""
    lake = Lake(spark, root)
    rows = _labelled(lake)
    sides = _random_sides(lake, seed)
    model = classify.fit_logistic(rows.join(sides.where(F.col("split") == "train"), "id", "left_semi"))
    test = rows.join(sides.where(F.col("split") == "test"), "id", "left_semi")
    return _report(classify.predict_presence(model, test))


# --- segmentation ----------------------------------------------------------------------------


def _resized(df: DataFrame, size: int, cols: list[str]) -> DataFrame:
    out = F.lit(size)
    df = df.withColumns({c: resize(F.col(c), "height", "width", out, out) for c in cols})
    return df.withColumns({"height": out, "width": out})


def segmentation_tiles(lake: Lake, seed: int = SEED, size: int | None = TARGET) -> DataFrame:
    """``id, variant, side, height, width, image, mask``: samples of the stratified split, resized to ``size``
    (None: as they are), those of the training side with their mirrored copies.  Written, as every epoch reads it."""
    sides = splits.stratified_split(lake.profiled, seed).select("id", F.col("split").alias("side"))
    tiles = lake.samples.join(sides, "id").select("id", "side", "height", "width", "image", F.col("mask").cast("array<double>").alias("mask"))
    if size is not None:
        tiles = _resized(tiles, size, ["image", "mask"])
    tiles = augment.mirrored(tiles, ["image", "mask"]).where("side = 'train' or variant = 'orig'")
    return sinks.write_table(tiles, "segmentation_tiles")


def pixel_training_sample(spark: SparkSession, root: str, budget: int = 50_000, seed: int = SEED, ids: DataFrame | None = None) -> DataFrame:
    """The class-balanced pixel sample that a per-pixel model is fitted on, from all samples or ``ids``."""
    masks = Lake(spark, root).samples.select("id", "mask")
    return pixels.balanced_sample(masks if ids is None else masks.join(ids, "id", "left_semi"), budget, seed)


def resume_training(spark: SparkSession, root: str, state: str | None = None, model_out: str | None = None, max_epochs: int = 200,
                    seed: int = SEED, stop_after: int | None = None) -> DataFrame:
    """Trains the segmenter from where the job in folder ``state`` stopped and returns its history.

    The network of the last improved epoch is saved once training has ended.  ``stop_after`` ends this run
    after so many epochs; the next one goes on.
    """
    tiles = segmentation_tiles(Lake(spark, root), seed, size=None)
    network, log = segment.train(tiles, state or scratch_path(spark, "training_state"), max_epochs, seed=seed, stop_after=stop_after)
    if network is not None and stop_after is None:
        network.save(spark, model_out or scratch_path(spark, "segmenter"))
    return log.select("epoch", "loss", "val_loss", "acc", "val_acc", "improved")


def train_with_validation(spark: SparkSession, root: str, max_epochs: int = 200, patience: int = 10,
                          seed: int = SEED, state: str | None = None) -> DataFrame:
    """Trains the per-pixel segmenter with early stopping, rate cuts on plateaus and best-model keeping;
    returns the training history with the rate that each epoch used."""
    tiles = segmentation_tiles(Lake(spark, root), seed)
    _, log = segment.train(tiles, state or scratch_path(spark, "training_state"), max_epochs, patience, seed=seed)
    return log.drop("weights")


def _maps(network: segment.Network, images: DataFrame, size: int = 101) -> DataFrame:
    """Probability maps at ``size`` x ``size`` of images that are resized for the network."""
    maps = segment.predict_maps(network, _resized(images.select("id", "height", "width", "image"), TARGET, ["image"]))
    return _resized(maps, size, ["prob"])


def fit_segmenter(spark: SparkSession, root: str, max_epochs: int = 200, patience: int = 10, seed: int = SEED,
                  model_out: str | None = None) -> tuple[segment.Network | None, DataFrame]:
    """Trains and saves the segmenter; returns it with its tuned threshold (``k, threshold, score, images, epochs``)."""
    lake = Lake(spark, root)
    network, log = segment.train(segmentation_tiles(lake, seed), scratch_path(spark, "training_state"), max_epochs, patience, seed=seed)
    if network is None:
        return None, spark.createDataFrame([], "k int, threshold double, score double, images long, epochs int")
    network.save(spark, model_out or scratch_path(spark, "segmenter"))
    valid = splits.stratified_split(lake.profiled, seed).where(F.col("split") == "valid").select("id")
    truth = sinks.write_table(lake.samples.join(valid, "id", "left_semi"), "validation_tiles")
    pairs = _maps(network, truth).join(truth.select("id", F.col("mask").alias("truth")), "id")
    curve = scoring.sweep_curve(scoring.sweep_stats(pairs.withColumn("run_id", F.lit(0).cast("long"))))
    best = scoring.best_threshold(curve)
    return network, best.select("k", "threshold", "score", "images", F.lit(log.count()).alias("epochs"))


def segmentation_training(spark: SparkSession, root: str, max_epochs: int = 200, patience: int = 10,
                          seed: int = SEED, model_out: str | None = None) -> DataFrame:
    """Whole segmentation job: split, resize, mirror, train with early stopping, predict the
    validation tiles back at 101x101 and tune the threshold.  Returns the tuned threshold."""
    return fit_segmenter(spark, root, max_epochs, patience, seed, model_out)[1]


def predict_masks(spark: SparkSession, root: str, max_epochs: int = 200, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Per-pixel probability maps for the test images at 101x101, from a saved segmenter or a new one."""
    network = segment.Network.load(spark, model_path) if model_path else fit_segmenter(spark, root, max_epochs, seed=seed)[0]
    images = Lake(spark, root).test_samples
    if network is None:
        return images.limit(0).select("id", "height", "width", F.col("image").alias("prob"))
    return _maps(network, images)


def score_test_set(spark: SparkSession, root: str, max_epochs: int = 200, seed: int = SEED, out: str | None = None,
                   model_path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Whole export job: upsample the test images, predict, downsample, threshold and write the run-length
    submission CSV.  With a saved segmenter ``threshold`` counts; a new one comes with its tuned threshold."""
    if model_path:
        network = segment.Network.load(spark, model_path)
    else:
        network, tuned = fit_segmenter(spark, root, max_epochs, seed=seed)
        best = tuned.first()
        threshold = best["threshold"] if best else threshold
    images = Lake(spark, root).test_samples
    maps = _maps(network, images) if network else images.limit(0).withColumnRenamed("image", "prob")
    masks = maps.withColumn("mask", raster.binarize("prob", F.lit(threshold)))
    sub = raster.with_runs(masks, "mask", "height", "width", "runs", "F").select(
        "id", raster.runs_text("runs").alias("rle_mask"))
    return sinks.read_submission(spark, sinks.write_submission(sub, out))
