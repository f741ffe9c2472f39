"""Multiclass scoring, metrics and Spark ML classifiers.

Scored rows carry ``mode`` (true class), ``predicted`` and
``probabilities`` (array of class probabilities in class order). Metrics
first reduce to the class-by-class count table (at most k^2 rows), so the
scored data is read once with partial aggregation. ROC-AUC is exact: one sort
in ranges ranks the scores of all classes and pairs of classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranks import pairwise_auc
from quarry.sources.tables import materialize


def argmax_class(probabilities) -> F.Column:
    """Class of the highest probability, the lower class on ties."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def confusion_matrix(scored: DataFrame, k: int) -> DataFrame:
    """Counts per (true, predicted) class over all k x k cells, zeros kept."""
    counts = scored.groupBy("mode", "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = scored.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("mode")).select(
        "mode", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("predicted"))
    return (cells.join(counts, ["mode", "predicted"], "left")
            .select(F.col("mode").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def metric_report(scored: DataFrame, k: int) -> DataFrame:
    """Per-class precision, recall, F1 and support for classes seen as truth
    or prediction, then accuracy, macro and weighted means (undefined
    ratios are 0)."""
    counts = scored.groupBy("mode", "predicted").agg(F.count(F.lit(1)).alias("n"))
    roles = counts.select(F.explode(F.array(
        F.struct(F.col("mode").alias("c"), F.col("n").alias("support"), F.lit(0).cast("long").alias("pred"),
                 F.when(F.col("mode") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("predicted").alias("c"), F.lit(0).cast("long").alias("support"),
                 F.col("n").alias("pred"), F.lit(0).cast("long").alias("tp")))).alias("r")).select("r.*")
    per = roles.groupBy("c").agg(F.sum("support").alias("support"), F.sum("pred").alias("pred"),
                                 F.sum("tp").alias("tp"))
    prec = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select(F.col("c").cast("string").alias("label"), prec.alias("precision"),
                     rec.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = per.agg(F.sum("support").alias("s"), F.sum("tp").alias("tp"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                  (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    acc = F.col("tp") / F.col("s")
    summary = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("s").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("s").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("s").alias("support")),
    )).alias("r")).select("r.*")
    return per.select("label", "precision", "recall", "f1", "support").unionByName(summary)


def ovo_macro_auc(scored: DataFrame, k: int) -> float | None:
    """Hand and Till one-vs-one macro AUC over class pairs both present. Each
    pair is judged by the scores of both its classes."""
    cells = scored.select("mode", F.posexplode("probabilities").alias("c", "s"))
    pairs = pairwise_auc(cells, "c", "s", "mode", k)
    of_pair = F.when(F.col("c") == F.col("b"), F.col("auc")).when(F.col("c") == F.col("a"), 1 - F.col("auc"))
    return pairs.agg(F.avg(of_pair)).first()[0]


def micro_auc(scored: DataFrame, k: int) -> float | None:
    """AUC over all window-class cells, positive where the class is true."""
    cells = scored.select("mode", F.posexplode("probabilities").alias("c", "s"))
    cells = cells.select(F.lit(0).alias("all"), (F.col("c") == F.col("mode")).cast("int").alias("y"), "s")
    found = pairwise_auc(cells, "all", "s", "y", 2).first()
    return found and found["auc"]


def roc_auc_table(scored: DataFrame, k: int) -> DataFrame:
    scored = materialize(scored, "scored")
    n = scored.count()
    rows = [("ovo_macro", n, ovo_macro_auc(scored, k)), ("micro", n, micro_auc(scored, k))]
    return scored.sparkSession.createDataFrame(rows, "kind string, windows bigint, auc double")


def _scored(model, test: DataFrame, label: str) -> DataFrame:
    out = model.transform(test).select(
        "sample_id", F.col(label).cast("int").alias("mode"),
        vector_to_array("probability").alias("probabilities"))
    return out.select("sample_id", "mode", argmax_class("probabilities").alias("predicted"),
                      "probabilities")


def fit_feature_classifier(train: DataFrame, test: DataFrame, features: list[str], label: str,
                           reg=0.01, folds: int = 3, seed: int = 7) -> DataFrame:
    """Mean imputation (learned on training rows), standardisation and
    multinomial logistic regression with an L2 penalty. A list of
    penalties is searched by k-fold cross-validation on training rows only,
    scored by log loss."""
    filled = [f"{c}__f" for c in features]
    imp = Imputer(inputCols=features, outputCols=filled, strategy="mean")
    asm = VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep")
    sc = StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="x", labelCol=label, family="multinomial",
                            elasticNetParam=0.0, maxIter=200)
    pipe = Pipeline(stages=[imp, asm, sc, lr])
    train = train.withColumn(label, F.col(label).cast("double"))
    if isinstance(reg, (list, tuple)):
        grid = ParamGridBuilder().addGrid(lr.regParam, list(reg)).build()
        ev = MulticlassClassificationEvaluator(labelCol=label, metricName="logLoss",
                                               probabilityCol="probability")
        model = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev,
                               numFolds=folds, seed=seed, parallelism=4).fit(train).bestModel
    else:
        lr.setRegParam(float(reg))
        model = pipe.fit(train)
    return _scored(model, test, label)


def fit_mlp_classifier(train: DataFrame, valid: DataFrame, test: DataFrame, features: str, label: str,
                       hidden: list[int], seed: int = 7, max_iters: tuple[int, ...] = (50, 200)) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Dense network with sigmoid hidden layers and a softmax output, trained
    by L-BFGS over the distributed training rows. Of the iteration limits the
    one with the smallest log loss on ``valid`` scores ``test``; the losses
    come with it."""
    width = len(train.select(features).first()[0])
    classes = int(train.agg(F.max(label)).first()[0]) + 1
    def prep(d: DataFrame) -> DataFrame:
        return d.withColumn("x", array_to_vector(features)).withColumn(label, F.col(label).cast("double"))

    loss = MulticlassClassificationEvaluator(labelCol=label, metricName="logLoss", probabilityCol="probability")
    tried = []
    for max_iter in max_iters:
        mlp = MultilayerPerceptronClassifier(featuresCol="x", labelCol=label, layers=[width, *hidden, classes],
                                             seed=seed, maxIter=max_iter, blockSize=128)
        model = mlp.fit(prep(train))
        tried.append((loss.evaluate(model.transform(prep(valid))), max_iter, model))
    best = min(tried, key=lambda t: t[:2])
    return _scored(best[2], prep(test), label), [(max_iter, value) for value, max_iter, _ in tried]
