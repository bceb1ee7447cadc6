"""Enrich comments with text model outputs. Inputs must have a unique ``o_orderkey`` and an ``o_comment`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lit, when

from opsloom.functions.text import word_count
from opsloom.models.language import LanguageModel, complete_with_status
from opsloom.models.lexical import TextModel
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.warehouse import Table

SENTIMENTS = ("Positive", "Negative", "Neutral")

# Scores with an absolute value at or below this threshold are neutral.
NEUTRAL_BAND = 0.2

# Prompt prefix for classifying a comment as one of SENTIMENTS; the comment text is appended.
SENTIMENT_INSTRUCTION = (
    "Classify the sentiment of this text as Positive, Negative, or Neutral and just return the values as "
    "Positive, Negative, or Neutral with one word: "
)


def sentiment_label(score: Column) -> Column:
    """Map a score to Positive, Negative or Neutral. Boundary values and nulls are Neutral."""
    return (
        when(score > NEUTRAL_BAND, "Positive")
        .when(score < -NEUTRAL_BAND, "Negative")
        .otherwise("Neutral")
    )


def score_sentiment(comments: DataFrame, model: TextModel) -> DataFrame:
    """Add the model's ``sentiment_score``, from -1 to 1, and its ``sentiment_label``."""
    scored = model(comments, "o_comment", "sentiment_score")
    return scored.withColumn("sentiment_label", sentiment_label(col("sentiment_score")))


def parse_label(response: Column, labels: Sequence[str]) -> Column:
    """Return the label matching the whole response, or null. Ignore case, surrounding whitespace and a trailing period."""
    return coalesce(
        *(
            when(response.rlike(rf"(?iU)\A\s*\Q{label}\E\s*\.?\s*\z"), label)
            for label in labels
        )
    )


def classify_by_prompt(
    comments: DataFrame,
    model: LanguageModel,
    instruction: str = SENTIMENT_INSTRUCTION,
    labels: Sequence[str] = SENTIMENTS,
) -> DataFrame:
    """Add the ``prompt``, the model's raw ``reply`` and the parsed ``sentiment_analysis`` label (null if unmatched)."""
    completions = model.complete(
        comments.withColumn("prompt", concat(lit(instruction), "o_comment")), "prompt"
    )
    return completions.select(
        *comments.columns,
        "prompt",
        col("response").alias("reply"),
        parse_label(col("response"), labels).alias("sentiment_analysis"),
        "error_message",
    )


def translate(comments: DataFrame, translator: TextModel) -> DataFrame:
    """Add the ``french_text`` translation and the ``word_count`` of the source comment."""
    with_word_count = repartition_for_parallelism(comments).withColumn(
        "word_count", word_count(col("o_comment"))
    )
    return translator(with_word_count, "o_comment", "french_text")


def summarise_and_translate(
    comments: DataFrame,
    summariser: TextModel,
    translator: TextModel,
    length_threshold: int = 50,
) -> DataFrame:
    """Filter to comments longer than ``length_threshold`` characters and add ``summary`` and ``french_summary``."""
    long_comments = comments.filter(length("o_comment") > length_threshold)
    return translator(
        summariser(long_comments, "o_comment", "summary"), "summary", "french_summary"
    )


def store_completions(
    df: DataFrame, prompt_col: str, model: LanguageModel, output_table: Table
) -> DataFrame:
    """Run the model on ``prompt_col`` and store the results, so reading them does not call the model again."""
    return output_table.replace(
        complete_with_status(df, prompt_col, model).drop(prompt_col)
    )
