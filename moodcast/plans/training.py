"""Jobs over hand-labelled posts: cleaning, features and the text classifiers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.rules import rule_code_to_label
from moodcast.operators import evaluation, messages, text_models
from moodcast.operators.scoring import enrich
from moodcast.sources.split import read_split, write_split
from moodcast.sources.tables import (
    LABELLED_POSTS,
    LEXICON,
    POST_MESSAGES,
    SCORED_POSTS,
    read_table,
    table_path,
)
from moodcast.sources.workspace import ensure_checkpoint_dir, run_dir, shared_dir

MODEL_NAMES = {"nb": "naive_bayes", "lr": "logistic_regression"}


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELLED_POSTS)


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_models.clean_examples(_labelled(spark, tables_dir))


def clean_labelled_posts(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Usable examples with cleaned labels.

    The other examples are quarantined with their raw label and a reason
    (see ``labelled_rejects``) in a table written beside the clean one
    (under ``out_dir``, or a fresh folder in the shared checkpoint folder);
    the returned examples are read back from the clean table.
    """
    clean = _examples(spark, tables_dir).select("example_id", "text", "label", "annotator",
                                                "labelled_at")
    base = out_dir or run_dir(spark, "labelled-split")
    paths = write_split(clean, labelled_rejects(spark, tables_dir), base,
                        ("examples", "quarantine"))
    return read_split(spark, paths["examples"])


def labelled_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples whose label is null or not one of the three classes."""
    return text_models.quarantined_examples(_labelled(spark, tables_dir))


def labelled_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts labelled differently by their examples."""
    return text_models.conflicts(_examples(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training label, its example count and the classifiers' index for it."""
    ex = _examples(spark, tables_dir).select("label")
    indexer = text_models.label_indexer().fit(ex)
    counts = ex.groupBy("label").agg(F.count(F.lit(1)).alias("n_examples"))
    return indexer.transform(counts).select("label", "n_examples", "label_index")


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifiers' tokens of each labelled text."""
    ex = text_models.distinct_examples(_labelled(spark, tables_dir)).select("example_id", "text")
    return text_models.tokenize(ex).select(
        "example_id", F.col("words").alias("tokens"), F.size("words").cast("int").alias("n_tokens"))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed raw term counts per labelled text."""
    ex = text_models.distinct_examples(_labelled(spark, tables_dir)).select("example_id", "text")
    return text_models.hashed_term_counts(ex)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights per training text and bucket."""
    return text_models.tfidf_weights(_examples(spark, tables_dir).select("example_id", "text"))


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts holding each token and its total occurrences."""
    ex = text_models.distinct_examples(_labelled(spark, tables_dir)).select("text")
    return text_models.token_document_frequency(ex)


def fit_and_save(spark: SparkSession, tables_dir: str, kinds=("nb", "lr"),
                 model_dir: str | None = None, fitted: dict | None = None) -> dict[str, str]:
    """Fit the classifiers on the cleaned examples and save them; returns their paths.

    ``fitted``, when given, receives the in-memory models (whose training
    summaries are not saved with them). The fresh models are also kept as
    the saved models of this version of the labelled table when none are
    kept yet, so later scoring and evaluation jobs load them.
    """
    ensure_checkpoint_dir(spark)
    models = text_models.fit_classifiers(_examples(spark, tables_dir), kinds)
    if fitted is not None:
        fitted.update(models)
    base = model_dir or run_dir(spark, "text-classifiers")
    kept = _model_cache_dir(spark, tables_dir)
    paths = {}
    for kind, model in models.items():
        path = os.path.join(base, MODEL_NAMES[kind])
        text_models.save_model(model, path)
        paths[kind] = path
        cached = os.path.join(kept, MODEL_NAMES[kind])
        if path != cached and not _exists(spark, cached):
            text_models.save_model(model, cached)
    return paths


def _fingerprint(spark: SparkSession, path: str) -> str:
    """A key that changes whenever the table at ``path`` changes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(fs.makeQualified(p))
    parts = [str(fs.makeQualified(p)), str(summary.getLength()), str(summary.getFileCount()),
             str(status.getModificationTime()), str(text_models.NUM_FEATURES)]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:32]


def saved_models(spark: SparkSession, tables_dir: str, kinds=("nb", "lr")) -> dict[str, str]:
    """Paths of classifiers trained on the current labelled table.

    Models are kept under the shared checkpoint folder, keyed by a
    fingerprint of the labelled table; they are trained and saved only when
    no saved copy for this version of the table exists, so scoring and
    evaluation jobs load a model instead of refitting it.
    """
    base = _model_cache_dir(spark, tables_dir)
    paths = {k: os.path.join(base, MODEL_NAMES[k]) for k in kinds}
    missing = [k for k in kinds if not _exists(spark, paths[k])]
    if missing:
        fit_and_save(spark, tables_dir, tuple(missing), model_dir=base)
    return paths


def _model_cache_dir(spark: SparkSession, tables_dir: str) -> str:
    key = _fingerprint(spark, table_path(tables_dir, LABELLED_POSTS))
    return os.path.join(shared_dir(spark), "moodcast-models", key)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _per_label(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    labels = text_models.model_labels(model)
    counts = _examples(spark, tables_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_examples"))
    return model.stages[0].transform(counts), labels


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save Naive Bayes; one row per label with its log prior."""
    path = fit_and_save(spark, tables_dir, ("nb",))["nb"]
    model = text_models.load_model(path)
    per_label, labels = _per_label(spark, tables_dir, model)
    priors = model.stages[-1].pi.toArray().tolist()
    prior_df = spark.createDataFrame([(float(i), float(p)) for i, p in enumerate(priors)],
                                     "label_index double, log_prior double")
    return (per_label.join(F.broadcast(prior_df), "label_index")
            .select("label", "n_examples", "label_index", "log_prior"))


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save logistic regression; one row per label with its intercept."""
    fitted: dict = {}
    path = fit_and_save(spark, tables_dir, ("lr",), fitted=fitted)["lr"]
    model = text_models.load_model(path)
    per_label, labels = _per_label(spark, tables_dir, model)
    lr = model.stages[-1]
    intercepts = lr.interceptVector.toArray().tolist()
    if len(intercepts) == 1 and len(labels) == 2:
        intercepts = [0.0, intercepts[0]]
    iterations = fit_iterations(fitted["lr"].stages[-1])
    params = spark.createDataFrame([(float(i), float(b)) for i, b in enumerate(intercepts)],
                                   "label_index double, intercept double")
    return (per_label.join(F.broadcast(params), "label_index")
            .select("label", "label_index", "n_examples", "intercept",
                    F.lit(iterations).cast("int").alias("iterations")))


def fit_iterations(lr_model) -> int:
    """Optimiser iterations of a freshly fitted logistic regression."""
    return int(lr_model.summary.totalIterations if lr_model.hasSummary else lr_model.iterations)


def _predictions(spark: SparkSession, tables_dir: str, paths: dict[str, str]) -> DataFrame:
    ex = _examples(spark, tables_dir).select("example_id", "text", "label")
    parts = []
    for kind, path in paths.items():
        model = text_models.load_model(path)
        p = text_models.predict(model, ex).select(
            F.lit(MODEL_NAMES[kind]).alias("model"), "label",
            F.col("predicted_label").alias("prediction"))
        parts.append(p)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_text_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save both classifiers; per model the label order and training accuracy."""
    paths = fit_and_save(spark, tables_dir)
    preds = _predictions(spark, tables_dir, paths)
    acc = preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("train_accuracy"))
    orders = spark.createDataFrame(
        [(MODEL_NAMES[k], text_models.model_labels(text_models.load_model(p)))
         for k, p in paths.items()], "model string, labels array<string>")
    return (acc.join(F.broadcast(orders), "model")
            .select("model", "n_examples", "labels", "train_accuracy"))


def evaluate_models_on_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set accuracy and weighted metrics of both classifiers."""
    paths = saved_models(spark, tables_dir)
    preds = _predictions(spark, tables_dir, paths)
    return evaluation.weighted_metrics(preds, by=("model",))


def compare_scorers_on_hand_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon, both keyword rules and both classifiers against hand labels.

    The classifiers judge only texts that they were not trained on.
    """
    ensure_checkpoint_dir(spark)
    examples = _examples(spark, tables_dir).select("example_id", "text", "label").checkpoint()
    scored = enrich(examples, read_table(spark, tables_dir, LEXICON), keys=("example_id",))
    fixed = {"lexicon": F.col("sentiment"), "rule_a": rule_code_to_label("nb_prediction"), "rule_b": rule_code_to_label("lr_prediction")}
    pairs = scored.select("label", F.explode(F.array(*[
        F.struct(F.lit(name).alias("scorer"), prediction.alias("prediction")) for name, prediction in fixed.items()])).alias("p"))
    learnt = text_models.unseen_predictions(examples)
    names = F.when(F.col("kind") == "nb", MODEL_NAMES["nb"]).otherwise(MODEL_NAMES["lr"])
    metrics = evaluation.weighted_metrics(
        pairs.select("p.scorer", "label", "p.prediction").unionByName(learnt.select(names.alias("scorer"), "label", "prediction")), by=("scorer",))
    scorers = spark.createDataFrame([(name,) for name in (*fixed, *MODEL_NAMES.values())], "scorer string")
    return (scorers.join(metrics, "scorer", "left")
            .withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("bigint")))


def model_vs_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (model, stored sentiment, predicted label) over the whole store."""
    paths = saved_models(spark, tables_dir)
    docs = (read_table(spark, tables_dir, SCORED_POSTS).select("text", "sentiment")
            .where(F.col("text").isNotNull() & F.col("sentiment").isNotNull()))
    parts = []
    for kind, path in paths.items():
        model = text_models.load_model(path)
        parts.append(text_models.predict(model, docs).select(
            F.lit(MODEL_NAMES[kind]).alias("model"), "sentiment", "predicted_label"))
    allp = parts[0].unionByName(parts[1])
    return allp.groupBy("model", "sentiment", "predicted_label").agg(
        F.count(F.lit(1)).alias("n"))


def predict_with_saved_model(spark: SparkSession, tables_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Apply a saved Naive Bayes model to every good landed post.

    Without ``model_path`` the model saved for the current labelled table
    is used (trained and saved first if there is none); scoring never refits.
    """
    path = model_path or saved_models(spark, tables_dir, ("nb",))["nb"]
    model = text_models.load_model(path)
    posts = messages.good_posts(read_table(spark, tables_dir, POST_MESSAGES), "text")
    return text_models.predict(model, posts).select("partition", "offset", "predicted_label",
                                                    "probability")
