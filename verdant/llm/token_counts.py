"""Token counts of whole texts, for planning a training run without keeping any ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdant.llm.text import flat_bytes, map_texts
from verdant.llm.tokens import TokenizerFile, encoder


def token_counts(docs: DataFrame, tokenizer: TokenizerFile, limit: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Texts are encoded in batches of about equal bytes. Only lengths leave a task. Long
    texts are cut before spaces that no token can span, so the sum over the parts is exact.

    One row per input row: id, n_bytes, n_tokens, over_limit. A null text is an empty one
    and has no tokens. Other columns are not read.
    """

    def kernel(part: pa.RecordBatch) -> pa.RecordBatch:
        _, bounds = encoder(tokenizer).encode(part.column(1))
        count = np.diff(bounds)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(np.diff(flat_bytes(part.column(1))[1])), pa.array(count), pa.array(count > limit)],
            names=[id, "n_bytes", "n_tokens", "over_limit"])

    return map_texts(docs, [id, text], kernel, f"`{id}` {docs.schema[id].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
