"""Offline lexicon-based sentiment and translation models.

The lexicon has the columns ``word`` (unique, lowercase), ``polarity`` and one column per target language.
A :data:`TextModel` takes a DataFrame, a text column name and an output column name, so any callable
with that signature can replace these models.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    size,
    substr,
    when,
    zip_with,
)

from opsloom.functions.numeric import ratio_or_zero
from opsloom.functions.text import (
    has_words,
    lowercase_array,
    words,
    split_words_and_separators,
)
from opsloom.models.language import OFFLINE, LanguageModel
from opsloom.operators.dictionary import lookup_terms
from opsloom.operators.sizing import repartition_for_parallelism

TextModel = Callable[[DataFrame, str, str], DataFrame]

# Sum polarities as fixed-point integers so order-dependent rounding cannot push a mean across a label threshold.
POLARITY_SCALE = 10**9


def _drop_nulls(values: Column | str) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


@dataclass(frozen=True)
class LexiconSentiment:
    """Scores text by the mean polarity of its lexicon matches: 0 if no words match, null for null text."""

    lexicon: DataFrame

    def __call__(self, df: DataFrame, text: str, output: str) -> DataFrame:
        polarities_df = self.lexicon.select(
            "word", F.round(col("polarity") * POLARITY_SCALE).cast("bigint")
        )
        matches_df = lookup_terms(
            repartition_for_parallelism(df).withColumn("_words", words(col(text))),
            "_words",
            polarities_df,
            "_found",
        )
        total = aggregate(
            _drop_nulls("_found"),
            lit(0).cast("bigint"),
            lambda acc, polarity: acc + polarity,
        )
        mean = ratio_or_zero(
            total, size(_drop_nulls("_found")).cast("bigint") * POLARITY_SCALE
        )
        return matches_df.select(
            *df.columns, when(col(text).isNotNull(), mean).alias(output)
        )


@dataclass(frozen=True)
class GlossaryTranslator:
    """Translates words found in the lexicon into ``language``, leaving all other characters unchanged.

    Also adds ``translated_count``, the number of words replaced.
    """

    lexicon: DataFrame
    language: str = "french"

    def __call__(self, df: DataFrame, text: str, output: str) -> DataFrame:
        glossary_df = self.lexicon.filter(has_words(col("word"))).select(
            "word", self.language
        )
        tokenized_df = df.withColumn(
            "_pieces", split_words_and_separators(col(text))
        ).withColumn("_terms", lowercase_array("_pieces"))
        matches_df = lookup_terms(tokenized_df, "_terms", glossary_df, "_found")
        translated_tokens = zip_with(
            "_found", "_pieces", lambda translation, token: coalesce(translation, token)
        )
        return matches_df.select(
            *df.columns,
            array_join(translated_tokens, "").alias(output),
            array_size(_drop_nulls("_found")).alias("translated_count"),
        )


@dataclass(frozen=True)
class LexiconClassifier:
    """A language model that only classifies the sentiment of the text following the ``instruction`` prefix."""

    lexicon: DataFrame
    instruction: str
    name: str = OFFLINE

    def complete(self, df: DataFrame, prompt_col: str) -> DataFrame:
        text_df = df.withColumn(
            "_subject", substr(prompt_col, lit(len(self.instruction) + 1))
        )
        score = col("_score")
        label = (
            when(score > 0, "Positive")
            .when(score < 0, "Negative")
            .when(score == 0, "Neutral")
        )
        return LexiconSentiment(self.lexicon)(text_df, "_subject", "_score").select(
            *df.columns,
            label.alias("response"),
            lit(None).cast("string").alias("error_message"),
        )


def make_prompted_model(model: LanguageModel, instruction: str) -> TextModel:
    """Wrap a language model as a text model, e.g. ``make_prompted_model(model, 'Translate into French: ')``.

    Rejected text produces a null output, with the reason in an additional ``<output>_error`` column.
    """

    def apply(df: DataFrame, text: str, output: str) -> DataFrame:
        results_df = model.complete(
            df.withColumn("_prompt", concat(lit(instruction), text)), "_prompt"
        )
        error = col("error_message").alias(f"{output}_error")
        return results_df.select(*df.columns, col("response").alias(output), error)

    return apply
