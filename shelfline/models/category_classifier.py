"""Predict a product's main category from its name."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, lit

from shelfline.functions.words import words
from shelfline.models.training import (
    prepare_examples,
    create_term_hasher,
    select_training_rows,
)
from shelfline.warehouse.current import newest_facts, join_categories


def _with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", words(coalesce("product_name", lit(""))))


def _train(training: DataFrame) -> list[Transformer]:
    """Fit Naive Bayes on product name tokens and return it with a stage that maps class indices to labels."""
    indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
    ).fit(training)
    return [
        # Most hashed features never occur, so the default smoothing of 1 would outweigh the observed token counts.
        NaiveBayes(labelCol="label_index", smoothing=0.02).fit(
            indexer.transform(training)
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return (
        model.transform(df)
        .select(*df.columns, "predicted", confidence)
        .drop("terms", "features")
    )


def classify_catalog(
    products: DataFrame, fact: DataFrame, categories: DataFrame, model_dir: str
) -> DataFrame:
    """Train on categorised products, save the model, and add a `predicted` main category to every product.

    A high-confidence prediction that differs from the product's `label` suggests a miscategorised product.
    If the training set is empty, no model is saved and predictions are null.
    """
    labels = join_categories(
        newest_facts(fact), categories, "cat_l1"
    ).withColumnRenamed("cat_l1", "label")
    labelled = _with_terms(products.join(labels, "product_id", "left")).select(
        "product_id", "label", "terms"
    )
    examples = prepare_examples(labelled)
    if select_training_rows(examples).isEmpty():
        default_predictions = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(0.0),
        }
        return examples.drop("features").withColumns(default_predictions)

    stages = _train(select_training_rows(examples))
    PipelineModel([create_term_hasher(), *stages]).write().overwrite().save(
        f"{model_dir}/category_classifier"
    )
    return _predict(PipelineModel(stages), examples)


def classify_names(df: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted` and `confidence` to any DataFrame with a `product_name` column, using the saved model."""
    return _predict(
        PipelineModel.load(f"{model_dir}/category_classifier"), _with_terms(df)
    )
