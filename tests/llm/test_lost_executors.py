"""Test that corpus operators return the same results when all shuffle output is lost mid-job."""

import pytest

from opsloom.llm import queries
from opsloom.llm.mixing import mix_sources
from opsloom.llm.pretokens import tokenizer_path
from opsloom.llm.token_counts import count_tokens
from opsloom.llm.token_files import encode_documents
from tests.llm.corpus import generate_text
from tests.support import force_large_input_plans, assert_same_rows, settings
from tests.test_lost_executors import collect_with_executor_loss

OPERATORS = {
    "mix": lambda docs: mix_sources(
        docs, [2, 1], block_words=8, shard_blocks=16
    ).report(),
    "token counts": lambda docs: count_tokens(
        docs, tokenizer_path(queries.COUNTING_TOKENIZER), broadcast_pretokens=10
    ),
    "token files": lambda docs: encode_documents(
        docs, tokenizer_path(queries.TRAINING_TOKENIZER), 2, 64
    ).selectExpr("inline(arrays_zip(doc_ids, doc_lengths))"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_same_rows_after_executor_loss(spark, documents, name):
    docs = documents(
        [(n, generate_text(n % 40, 5 + n % 9), None, "ab"[n % 2]) for n in range(120)]
    )
    with force_large_input_plans(spark, 10_000), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = OPERATORS[name](docs)
        assert_same_rows(collect_with_executor_loss(result), result.select("*"))
