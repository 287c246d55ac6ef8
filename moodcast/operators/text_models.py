"""Hand-labelled training texts and TF-IDF text classifiers (MLlib).

Features are MLlib's own stages, so training and scoring share one
definition: ``Tokenizer`` (lower-case, split at every single white-space
character, trailing empty pieces dropped), ``HashingTF`` (MurmurHash3 x86
32-bit, seed 42, 262144 buckets, raw counts) and ``IDF``
(``ln((N + 1) / (df + 1))``, no normalisation). Labels are indexed by
``StringIndexer`` with the most frequent label first and ties alphabetical.

Per-bucket views of the sparse feature vectors are read back through
``to_json``, which exposes a vector's indices and values as plain arrays,
so no Python touches the rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    StringIndexer,
    Tokenizer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions.text import with_first_marks
from moodcast.operators import wide_regression

LABELS = ("positive", "negative", "neutral")
NUM_FEATURES = 262144

_VECTOR_SCHEMA = "struct<v: struct<indices: array<int>, values: array<double>>>"


def clean_label(label: Column | str) -> Column:
    """Label with surrounding white space removed, lower-cased."""
    c = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(c, "^\\s+|\\s+$", ""))


def distinct_examples(labelled: DataFrame) -> DataFrame:
    """One row per example_id (rows with the same example_id are whole-row copies)."""
    return labelled.distinct()


def clean_examples(labelled: DataFrame) -> DataFrame:
    """Examples whose cleaned label is positive, negative or neutral, label cleaned."""
    return (distinct_examples(labelled).withColumn("label", clean_label("label"))
            .where(F.col("label").isin(*LABELS)))


def quarantined_examples(labelled: DataFrame) -> DataFrame:
    """Examples whose label cannot be used, with reason null_label or unknown_label."""
    d = distinct_examples(labelled)
    cleaned = clean_label("label")
    reason = F.when(F.col("label").isNull(), "null_label").when(
        ~cleaned.isin(*LABELS), "unknown_label")
    return (d.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("example_id", "text", F.col("label").alias("raw_label"), "annotator",
                    "labelled_at", "reason"))


def conflicts(examples: DataFrame) -> DataFrame:
    """Texts whose examples carry two or more different cleaned labels."""
    return (examples.groupBy("text")
            .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                 F.count(F.lit(1)).alias("n_examples"),
                 F.count_distinct("annotator").alias("n_annotators"))
            .where(F.size("labels") >= 2))


def feature_stages(num_features: int = NUM_FEATURES, text_col: str = "text"):
    """Tokenizer, HashingTF and IDF stages."""
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features, binary=False),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
    ]


def label_indexer() -> StringIndexer:
    """Most frequent label gets index 0, ties alphabetical; unseen labels fail."""
    return StringIndexer(inputCol="label", outputCol="label_index",
                         stringOrderType="frequencyDesc", handleInvalid="error")


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``words``: the classifiers' tokens of each text."""
    return Tokenizer(inputCol=text_col, outputCol="words").transform(df)


def vector_entries(vector_col: str, index_name: str = "bucket", value_name: str = "value"
                   ) -> Column:
    """Array of (index, value) structs of a sparse or dense MLlib vector column."""
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_SCHEMA)
    return F.arrays_zip(parsed.v.indices.alias(index_name), parsed.v.values.alias(value_name))


def hashed_term_counts(df: DataFrame, key: str = "example_id",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (key, bucket) with the raw term count ``tf``."""
    words = tokenize(df.select(key, "text"))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(words)
    return (tf.select(key, F.explode(vector_entries("tf", "bucket", "tf")).alias("e"))
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.tf").alias("tf")))


def tfidf_weights(examples: DataFrame, key: str = "example_id",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Per (key, bucket): tf, document frequency, idf and the tf-idf weight.

    The weight is the fitted ``IDF`` stage's output. Document frequencies
    are counted with one aggregation over the (key, bucket) rows; the
    per-bucket table has at most ``num_features`` rows, a bound fixed by the
    parameter, so it joins back as a broadcast.
    """
    words = tokenize(examples.select(key, "text"))
    stages = feature_stages(num_features)[1:]
    model = Pipeline(stages=stages).fit(words)
    out = model.transform(words)
    n_rows = F.lit(examples.count())
    zipped = F.arrays_zip(vector_entries("tf", "bucket", "tf").alias("t"),
                          vector_entries("features", "bucket", "w").alias("f"))
    e = (out.select(key, F.explode(zipped).alias("e"))
         .select(key, F.col("e.t.bucket").alias("bucket"), F.col("e.t.tf").alias("tf"),
                 F.col("e.f.w").alias("weight")))
    df = e.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return (e.join(F.broadcast(df), "bucket")
            .select(key, "bucket", "tf", "df",
                    F.ln((n_rows + 1) / (F.col("df") + 1)).alias("idf"), "weight"))


def token_document_frequency(df: DataFrame) -> DataFrame:
    """Per distinct non-empty token: texts holding it and total occurrences."""
    e = (tokenize(df.select("text")).select(F.inline(with_first_marks("words")))
         .where(F.col("token") != ""))
    return e.groupBy("token").agg(F.count_if("first").alias("n_texts"),
                                  F.count(F.lit(1)).alias("n_occurrences"))


def classifier_pipeline(kind: str, num_features: int = NUM_FEATURES) -> Pipeline:
    """Label indexer, feature stages and a Naive Bayes (``nb``) or logistic regression (``lr``)."""
    if kind == "nb":
        clf = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0,
                         modelType="multinomial")
    elif kind == "lr":
        clf = LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=100,
                                 tol=1e-6, regParam=0.0, elasticNetParam=0.0, family="multinomial",
                                 fitIntercept=True, standardization=True)
    else:
        raise ValueError(f"unknown classifier {kind!r}")
    return Pipeline(stages=[label_indexer(), *feature_stages(num_features), clf])


def fit_wide_regression(lr: LogisticRegression, featurized: DataFrame, num_features: int, n_occurring: int,
                        n_classes: int, buckets_per_block: int = 50_000) -> LogisticRegressionModel:
    """The model that ``lr`` would fit, without a gradient on Spark's driver at every evaluation."""
    rows = featurized.select("label_index", vector_entries("features").alias("entries"))
    fitted = wide_regression.fit(rows, num_features, -(-n_occurring // buckets_per_block), n_classes,
                                 lr.getMaxIter(), lr.getTol())
    sc = featurized.sparkSession.sparkContext
    matrix = DenseMatrix(n_classes, num_features, fitted.coefficients.ravel(order="F"))
    model = LogisticRegressionModel(sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        lr.uid, _py2java(sc, matrix), _py2java(sc, Vectors.dense(fitted.intercepts)), n_classes, True))
    model.iterations = fitted.iterations
    return model


def fit_classifiers(examples: DataFrame, kinds=("nb", "lr"), num_features: int = NUM_FEATURES,
                    rows_per_partition: int = 200_000, gathered_buckets: int = 20_000
                    ) -> dict[str, PipelineModel]:
    """Fit each classifier on the same training rows and the same fitted feature stages.

    The rows are checkpointed once, in one partition per ``rows_per_partition``
    examples. The label indexer, tokenizer, term counts and IDF are fitted
    once and shared by both pipelines.

    Logistic regression reads only the hashed buckets that occur in the
    training rows (a ``VectorSlicer`` stage saved with the model). With
    feature standardisation a bucket that never occurs has zero variance and
    keeps a zero coefficient, so the fitted model is the same, while each
    optimiser iteration handles the occurring buckets instead of all
    ``num_features``. Naive Bayes keeps every bucket, because its smoothing
    spreads over all of them.

    MLlib's optimiser takes 24 bytes for each occurring bucket to Spark's
    driver, about a hundred times. Where more than ``gathered_buckets`` occur,
    the same model is fitted with coefficients that stay on the executors.
    """
    rows = examples.select("text", "label")
    n = rows.count()
    parts = max(1, -(-n // rows_per_partition))
    train = rows.repartition(parts).checkpoint()
    features = Pipeline(stages=[label_indexer(), *feature_stages(num_features)]).fit(train)
    featurized = features.transform(train).select("label_index", "features").checkpoint()
    models = {}
    for kind in kinds:
        if kind == "nb":
            clf = classifier_pipeline("nb", num_features).getStages()[-1].fit(featurized)
            models[kind] = PipelineModel(stages=[*features.stages, clf])
        elif kind == "lr":
            doc_freq = features.stages[-1].docFreq
            occurring = [i for i, d in enumerate(doc_freq) if d > 0]
            lr = classifier_pipeline("lr", num_features).getStages()[-1]
            if len(occurring) > gathered_buckets:
                n_classes = len(features.stages[0].labelsArray[0])
                fitted = fit_wide_regression(lr, featurized, num_features, len(occurring), n_classes)
                models[kind] = PipelineModel(stages=[*features.stages, fitted])
                continue
            slicer = VectorSlicer(inputCol="features", outputCol="active_features",
                                  indices=occurring)
            lr = lr.setFeaturesCol("active_features")
            fitted = lr.fit(slicer.transform(featurized))
            models[kind] = PipelineModel(stages=[*features.stages, slicer, fitted])
        else:
            raise ValueError(f"unknown classifier {kind!r}")
    return models


def fold_of(text: Column | str, n_folds: int) -> Column:
    """The fold of a text; equal texts share one."""
    return F.pmod(F.xxhash64(text), F.lit(n_folds)).cast("int")


def unseen_predictions(examples: DataFrame, key: str = "example_id", kinds=("nb", "lr"), n_folds: int = 5) -> DataFrame:
    """(kind, key, label, prediction): every example judged by models that never saw its text.

    Examples are dealt into folds by text. For each fold, all stages,
    document frequencies included, are fitted on the other folds. The folds
    are fitted side by side, since each alone leaves most of a cluster idle.
    An example whose text makes up the whole table has no prediction.
    """
    dealt = examples.select(key, "text", "label", fold_of("text", n_folds).alias("fold")).checkpoint()
    sizes = {r.fold: r["count"] for r in dealt.groupBy("fold").count().collect()}

    def judge(fold: int) -> list[DataFrame]:
        held_out = dealt.where(F.col("fold") == fold).select(key, F.col("label").alias("truth"), "text")
        if len(sizes) == 1:
            guesses = {kind: held_out.withColumn("predicted_label", F.lit(None).cast("string")) for kind in kinds}
        else:
            models = fit_classifiers(dealt.where(F.col("fold") != fold), kinds)
            guesses = {kind: predict(model, held_out) for kind, model in models.items()}
        return [g.select(F.lit(kind).alias("kind"), key, F.col("truth").alias("label"), F.col("predicted_label").alias("prediction")).checkpoint()
                for kind, g in guesses.items()]

    empty = dealt.select(F.lit("").alias("kind"), key, "label", F.col("label").alias("prediction")).limit(0)
    with ThreadPoolExecutor(n_folds) as pool:
        parts = pool.map(inheritable_thread_target(examples.sparkSession)(judge), sorted(sizes))
    return reduce(DataFrame.unionByName, [part for fold in parts for part in fold], empty)


def model_labels(model: PipelineModel) -> list[str]:
    """Label order of a fitted pipeline: index i is the i-th label."""
    return list(model.stages[0].labelsArray[0])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing path fails unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and its ``probability`` (for models with probabilities).

    Works on batch and streaming DataFrames; the input needs ``text`` and no
    label column.
    """
    labels = model_labels(model)
    scored = model.transform(df)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    out = to_label.transform(scored)
    if "probability" in out.columns:
        out = out.withColumn("probability", F.array_max(vector_to_array("probability")))
    return out
