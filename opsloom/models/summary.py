"""Offline extractive summarization that selects key sentences by word frequency (Luhn, 1958)."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opsloom.functions.text import sentences, words


@dataclass(frozen=True)
class ExtractiveSummarizer:
    """Selects the ``count`` highest-scoring sentences of each text, preserving their original order.

    A sentence's score is the mean in-text frequency of its content words (stop words excluded). Ties are
    broken by most content words, then earliest position. Duplicate sentences are selected only when no
    other candidates remain. ``key`` must name a unique, non-null column.
    """

    key: str
    count: int = 2

    def __call__(self, df: DataFrame, text: str, output: str) -> DataFrame:
        # Spark infers this filter for only one side of the join. Applying it to both lets them share a scan and shuffle.
        partitioned_df = df.filter(col(self.key).isNotNull()).repartition(self.key)
        sentences_df = partitioned_df.withColumn("_sentences", sentences(col(text)))
        top_sentences = transform(
            "_places", lambda position: get("_sentences", position)
        )
        summary = array_join(coalesce(top_sentences, "_sentences"), " ")
        return sentences_df.join(self._choose(sentences_df), self.key, "left").select(
            *df.columns, summary.alias(output)
        )

    def _choose(self, sentences_df: DataFrame) -> DataFrame:
        """Return the top sentence positions for texts with more than ``count`` sentences, with no extra shuffle."""
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        content_words = F.filter(
            words(col("sentence")), lambda word: ~word.isin(stop_words)
        )
        # A filter before the explode would be pushed down to the scan and repeat the sentence splitting.
        sentences_to_rank = when(size("_sentences") > self.count, col("_sentences"))
        words_df = (
            sentences_df.select(
                self.key, posexplode(sentences_to_rank).alias("place", "sentence")
            )
            .select(
                self.key,
                "place",
                xxhash64("sentence").alias("wording"),
                content_words.alias("words"),
            )
            .select(self.key, "place", "wording", explode_outer("words").alias("word"))
        )
        frequencies_df = words_df.withColumn(
            "frequency", F.count("word").over(Window.partitionBy(self.key, "word"))
        )
        scores_df = frequencies_df.groupBy(self.key, "wording", "place").agg(
            avg("frequency").alias("score"), F.count("word").alias("length")
        )
        duplicate_rank = row_number().over(
            Window.partitionBy(self.key, "wording").orderBy("place")
        )
        sort_key = struct("repeat", -col("score"), -col("length"), "place")
        top_ranked = F.slice(sort_array(collect_list(sort_key)), 1, self.count)
        return (
            scores_df.withColumn("repeat", duplicate_rank)
            .groupBy(self.key)
            .agg(sort_array(top_ranked["place"]).alias("_places"))
        )
