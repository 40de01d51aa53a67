"""Training data preparation: temporal splits, category frequencies and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from termwise.models.encoding import Encoder
from termwise.operators import summaries
from termwise.plans.campus import CampusData
from termwise.schema import ENROLLMENT_KEY, LABEL, MODEL_INPUTS
from termwise.session import materialized
from termwise.sources.inputs import Source


def split_class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, class balance and class weights of the train, validation and test splits."""
    return summaries.class_balance(CampusData(spark, source).labelled())


def category_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequencies and fixed integer codes of the categorical features in each temporal split."""
    return summaries.category_shares(CampusData(spark, source).labelled())


def design_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize numeric features and one-hot encode categorical ones, fitting the encoder on the train split only."""
    passthrough_columns = (*ENROLLMENT_KEY, "data_split", LABEL)
    labelled_df = materialized(
        CampusData(spark, source)
        .labelled()
        .selectExpr(*passthrough_columns, *MODEL_INPUTS)
    )
    encoder = Encoder.fit(labelled_df.filter("data_split = 'train'"))
    return labelled_df.selectExpr(
        *passthrough_columns, f"{encoder.standardized} AS encoded"
    )
