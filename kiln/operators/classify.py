"""Page classifier: bag-of-words features and multinomial logistic regression.

The feature model (tokenizer, stop words, fixed vocabulary, label numbering)
and the classifier are saved and loaded with MLlib persistence, so scoring
jobs decode predictions with the training numbering.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import pages as P

MAX_ITER = 20
REG_PARAM = 0.3


class Settings(NamedTuple):
    """Most terms kept, fewest training pages with a term, strength of regularisation and its L1 part."""

    vocab_size: int = P.VOCAB_SIZE
    min_pages: int = P.MIN_DOC_FREQ
    penalty: float = REG_PARAM
    l1_share: float = 0.0


@dataclass
class PageClassifier:
    features: PipelineModel
    model: LogisticRegressionModel

    @property
    def labels(self) -> list[str]:
        return list(self.features.stages[-1].labels)

    def save(self, path: str) -> None:
        self.features.write().overwrite().save(f"{path}/features")
        self.model.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, path: str) -> PageClassifier:
        return cls(PipelineModel.load(f"{path}/features"), LogisticRegressionModel.load(f"{path}/classifier"))

    def predict(self, texts: DataFrame, out: str = "predicted") -> DataFrame:
        """Adds ``out``, the predicted tag, to rows with a ``text`` column (null text allowed)."""
        staged = texts.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
        scorer = self.features.stages[:-1]
        for stage in scorer:
            staged = stage.transform(staged)
        scored = self.model.transform(staged)
        decode = IndexToString(inputCol="prediction", outputCol=out, labels=self.labels)
        return decode.transform(scored).drop("_text", "_raw_tokens", "tokens", "features", "rawPrediction", "probability", "prediction")


def regression(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, l1_share: float = 0.0) -> LogisticRegression:
    """The classifier's unfitted regression, from ``features`` to ``label``."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=l1_share, family="multinomial", featuresCol="features", labelCol="label")


def fit_page_classifier(train: DataFrame, vocab_terms: list[str], tag_labels: list[str],
                        max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, l1_share: float = 0.0) -> PageClassifier:
    """Fits the classifier on ``train`` rows with ``text`` and ``tag``.

    ``vocab_terms`` and ``tag_labels`` are the ordered vocabulary and label
    numbering computed from the training split (both bounded: the vocabulary
    by its cap, the labels by the tag set).
    """
    tok, stop = P.token_stages("_text", "tokens")
    vectorizer = P.count_vectorizer(vocab_terms, "tokens", "features")
    indexer = StringIndexerModel.from_labels(tag_labels, inputCol="tag", outputCol="label", handleInvalid="error")
    features = PipelineModel(stages=[tok, stop, vectorizer, indexer])
    staged = features.transform(train.withColumn("_text", F.coalesce(F.col("text"), F.lit(""))))
    return PageClassifier(features, regression(max_iter, reg_param, l1_share).fit(staged.select("features", "label")))
