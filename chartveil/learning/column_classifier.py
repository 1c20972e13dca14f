"""Column classifier trained on data steward verdicts, for columns that keyword and pattern rules miss or misclassify.

A column's features are the words and character trigrams of its name, the rule-based findings, and the
patterns, lengths, prefixes and suffixes that are common among its values. A multinomial logistic regression maps
these to a category. Terms are hashed, so the saved model contains no cell values.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.text import normalize_text
from chartveil.learning.fitting import fit_logistic
from chartveil.operators.reviews import categories_or_none_label
from chartveil.operators.uploads import UPLOAD_COLUMN_KEY, Uploads
from chartveil.rules import NO_PII_CATEGORY
from chartveil.sources.store import open_table, save_table
from chartveil.sources.tables import create_local_df

HASH_BUCKETS = 1 << 11
ITERATIONS = 25
L2_PENALTY = 0.05
# A value term is repeated once per 10% of the column's values that have it, so rare terms are dropped.
FREQUENCY_BINS = 10

# Value terms are counted by hash bucket, which bounds the number of distinct terms per column.
_NUM_HASH_BUCKETS = 1 << 14
_TERM_COLUMNS = ("name_terms", "value_terms")


def extract_column_terms(uploads: Uploads, findings: DataFrame) -> DataFrame:
    """Return ``name_terms``, ``value_terms`` and the rule-based ``rule_category`` for each upload column."""
    value = F.col("value")
    value_pattern = F.regexp_replace(
        F.regexp_replace(value, r"\p{L}[\p{L} ]*", "a"), r"\p{Nd}+", "9"
    )
    bucket = F.pmod(F.xxhash64("kind", "term"), F.lit(_NUM_HASH_BUCKETS))
    term_counts = (
        uploads.values()
        .select(*UPLOAD_COLUMN_KEY, normalize_text(value).alias("value"))
        .withColumn("outline", value_pattern)
        .select(
            *UPLOAD_COLUMN_KEY,
            F.posexplode(_value_terms(value, F.col("outline"))).alias("kind", "term"),
        )
        .where("term IS NOT NULL")
        .groupBy(*UPLOAD_COLUMN_KEY, bucket.alias("term"))
        .agg(F.count("*").alias("uses"), F.count_if(F.col("kind") == 0).alias("values"))
        .groupBy(*UPLOAD_COLUMN_KEY)
        .agg(
            F.collect_list(F.struct("term", "uses")).alias("terms"),
            F.sum("values").alias("value_count"),
        )
    )
    repeat_count_sql = f"int(rint(entry.uses * {FREQUENCY_BINS} / value_count))"
    weighted_terms = F.expr(
        f"flatten(transform(terms, entry -> array_repeat(string(entry.term), {repeat_count_sql})))"
    )
    return findings.join(term_counts, list(UPLOAD_COLUMN_KEY), "left").select(
        *UPLOAD_COLUMN_KEY,
        F.concat(_name_terms(F.col("column_name")), "phi_types").alias("name_terms"),
        F.coalesce(weighted_terms, F.array()).alias("value_terms"),
        categories_or_none_label()[0].alias("rule_category"),
    )


def _name_terms(column_name: Column) -> Column:
    words = F.regexp_replace(
        F.lower(F.coalesce(column_name, F.lit(""))), r"\P{L}+", " "
    )
    trigrams = F.regexp_extract_all(
        F.concat(F.lit(" "), words, F.lit(" ")), F.lit("(?=(...))")
    )
    return F.concat(F.split(F.trim(words), " "), trigrams)


def _value_terms(value: Column, value_pattern: Column) -> Column:
    """Return terms for a value's pattern of words, numbers and symbols, its length, and its prefix and suffix."""
    length = F.length(value)
    return F.array(
        value_pattern,
        F.when(value_pattern.contains("9"), F.concat_ws(" ", value_pattern, length)),
        F.floor(F.log2(length + 1) * 2).cast("string"),
        F.when(value_pattern.startswith("a"), F.substring(value, 1, 2)),
        F.when(value_pattern.endswith("a"), F.substring(value, -3, 3)),
    )


@dataclass(frozen=True)
class ColumnClassifier:
    """The categories seen in training and a logistic regression over them (``None`` if there is only one)."""

    categories: list[str]
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, labelled_df: DataFrame) -> ColumnClassifier:
        """Train on column terms labelled with a ``verdict``. With no examples, every column is predicted non-PII."""
        class_counts = dict(labelled_df.groupBy("verdict").count().collect())
        categories = sorted(class_counts) or [NO_PII_CATEGORY]
        if len(categories) == 1:
            return cls(categories, None)
        label = F.array_position(F.lit(categories), F.col("verdict")) - 1
        examples = _with_features(labelled_df).withColumns(
            {"label": label, "weight": F.lit(1)}
        )
        regression = fit_logistic(
            examples, sum(class_counts.values()), "multinomial", L2_PENALTY, ITERATIONS
        )
        return cls(categories, regression.setProbabilityCol(""))

    def predict(self, terms_df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to the output of ``extract_column_terms``."""
        if self.regression is None:
            return terms_df.withColumn("predicted_category", F.lit(self.categories[0]))
        category = F.get(F.lit(self.categories), F.col("prediction").cast("int"))
        scored = self.regression.transform(_with_features(terms_df))
        return scored.select(*terms_df.columns, category.alias("predicted_category"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new model version alongside any earlier ones in ``folder``, and only then mark it as current."""
        version = None
        if self.regression is not None:
            version = uuid4().hex
            self.regression.save(f"{folder}/{version}")
        metadata_df = create_local_df(
            spark,
            [(self.categories, version)],
            "categories array<string>, version string",
        )
        save_table(metadata_df, f"{folder}/current")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ColumnClassifier:
        categories, version = open_table(spark, f"{folder}/current").first()
        return cls(
            categories,
            (
                None
                if version is None
                else LogisticRegressionModel.load(f"{folder}/{version}")
            ),
        )


def _with_features(terms_df: DataFrame) -> DataFrame:
    """Add ``features``, normalizing name and value terms separately so both weigh the same regardless of term count."""
    stages = [
        *(
            HashingTF(
                inputCol=name, outputCol=f"{name}_counts", numFeatures=HASH_BUCKETS
            )
            for name in _TERM_COLUMNS
        ),
        *(
            Normalizer(inputCol=f"{name}_counts", outputCol=f"{name}_vector")
            for name in _TERM_COLUMNS
        ),
        VectorAssembler(
            inputCols=[f"{name}_vector" for name in _TERM_COLUMNS], outputCol="features"
        ),
    ]
    return PipelineModel(stages).transform(terms_df)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the rules, measured against the verdicts."""
    return predictions.where("verdict IS NOT NULL").selectExpr(
        "count(*) AS labelled_columns",
        "avg(int(predicted_category = verdict)) AS model_accuracy",
        "avg(int(rule_category = verdict)) AS rule_accuracy",
    )
