"""Count the tokens of texts without encoding each of them.

The pieces of a pre-token are counted once; a text's count is the sum over its
pre-tokens' frequencies. No token ids are kept. The distinct pre-tokens are
joined to the texts inside each task: every worker keeps the ones it has met
in a sorted array, so the frequencies, which outnumber the texts a hundred to
one, are never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vinylgraph.llm.batches import measure_texts
from vinylgraph.llm.pretokens import PieceTable
from vinylgraph.llm.text_arrays import Texts, summed

#: Longest context, in tokens, that a text fits into whole.
CONTEXT_TOKENS = 1024


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text", context: int = CONTEXT_TOKENS
) -> DataFrame:
    """The id, UTF-8 bytes and tokens of every text, and whether it exceeds ``context`` tokens.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library
    on the machine that starts the job; its content (a vocabulary of fixed
    size) goes to the tasks. NULL and empty texts have no tokens; repeated
    rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure():
        table = PieceTable(tokenizer.value)

        def function(texts: Texts) -> dict[str, np.ndarray]:
            rows, bounds = table.rows(texts)
            counts = summed(table.counts[rows], bounds)
            return {"n_bytes": np.diff(texts.bounds), "n_tokens": counts, "over_limit": counts > context}

        return function

    return measure_texts(docs, id_column, text, "n_bytes long, n_tokens long, over_limit boolean", measure)
