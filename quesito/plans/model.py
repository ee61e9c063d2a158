"""Admission risk: the chance that a response reports hospital admission.

A logistic regression learned with Spark MLlib from the curated labels:
symptoms, demographics (area, sex, education, age band, state) and benefits.
Training uses the responses whose admission answer is 'Sim' or 'Não'; every
curated response is then scored.  Each label column is one-hot encoded with
NULL and unseen labels as a category of their own, so no row is dropped.

Fitting is distributed (the optimiser aggregates gradients across
partitions) and scoring is a per-row projection, so both scale with the
store.  The fitted model is small: one weight per label value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito.functions.columns import is_yes
from quesito.sources import tables
from quesito.spec import BENEFIT_COLUMNS, CURATED_COLUMNS, SYMPTOM_COLUMNS

FEATURES = [*SYMPTOM_COLUMNS, "situacao_domicilio", "sexo", "escolaridade", "faixa_idade", "uf_sigla",
            *BENEFIT_COLUMNS]
TARGET = "internacao"
MISSING = "(ausente)"


@dataclass
class AdmissionModel:
    """The fitted steps: label indexing, one-hot encoding and the regression."""

    indexer: StringIndexerModel
    encoder: OneHotEncoderModel
    regression: LogisticRegressionModel
    features: Sequence[str]

    def score(self, curated: DataFrame, column: str = "admission_probability") -> DataFrame:
        """``curated`` with the predicted probability of admission appended."""
        vectors = _vectors(self.indexer, self.encoder, _prepared(curated, self.features), self.features)
        scored = self.regression.transform(vectors)
        prob = F.get(vector_to_array("probability"), 1)
        return scored.select(*curated.columns, prob.alias(column))


def _prepared(curated: DataFrame, features: Sequence[str]) -> DataFrame:
    return curated.select("*", *[F.coalesce(F.col(c), F.lit(MISSING)).alias(f"_f_{c}") for c in features])


def _vectors(indexer, encoder, df: DataFrame, features: Sequence[str]) -> DataFrame:
    encoded = encoder.transform(indexer.transform(df))
    return VectorAssembler(inputCols=[f"_v_{c}" for c in features], outputCol="features").transform(encoded)


def training_rows(curated: DataFrame) -> DataFrame:
    """Responses with a yes or no admission answer, labelled 1.0 or 0.0."""
    return (curated.filter(F.col(TARGET).isin("Sim", "Não"))
            .withColumn("label", is_yes(TARGET).cast("double")))


def fit(curated: DataFrame, features: Sequence[str] = FEATURES, reg: float = 0.01,
        max_iter: int = 50) -> AdmissionModel:
    """Fit the admission model on the answered responses of ``curated``."""
    features = list(features)
    train = _prepared(training_rows(curated), features)
    indexer = StringIndexer(inputCols=[f"_f_{c}" for c in features], outputCols=[f"_i_{c}" for c in features],
                            handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    indexed = indexer.transform(train)
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in features], outputCols=[f"_v_{c}" for c in features],
                            handleInvalid="keep", dropLast=True).fit(indexed)
    vectors = _vectors(indexer, encoder, train, features)
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                                    maxIter=max_iter).fit(vectors)
    return AdmissionModel(indexer, encoder, regression, features)


def held_out_auc(curated: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> float:
    """Area under the ROC curve on answered responses held out from fitting."""
    labelled = training_rows(curated)
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed)
    model = fit(train.drop("label"))
    scored = model.score(test)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="admission_probability", labelCol="label")
    return evaluator.evaluate(scored)


def admission_risk(curated: DataFrame) -> DataFrame:
    """Every curated response with its predicted probability of admission.

    When no response answers the admission question there is nothing to learn
    from, and every probability is NULL.
    """
    curated = curated.select(*CURATED_COLUMNS)
    if training_rows(curated).isEmpty():
        return curated.withColumn("admission_probability", F.lit(None).cast("double"))
    return fit(curated).score(curated)


def run_admission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return admission_risk(tables.curated_answers(spark, root))
