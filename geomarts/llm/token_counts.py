"""Token counts of documents without encoding every word.

Most words of a text are single tokens. Which vocabulary strings encode alone as
one token is proved once against the tokenizer itself; such words are counted by
lookup and only the others go through byte-pair merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.pretokens import encoder
from geomarts.llm.words import map_rows


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Size of every document in bytes and tokens: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers`` library that
    every executor can read. Counts equal the library's for the whole text, without
    added special tokens; special strings inside a text count as one token, which is
    the library's default. Null and empty texts have 0 tokens. Rows stand for
    themselves: repeated ids or texts each get a row, null ids are kept, and other
    columns are ignored.
    """

    def rows(documents):
        own = encoder(tokenizer_path)
        for doc_id, text in documents:
            text = text or ""
            yield doc_id, len(text.encode()), own.count(text)

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, "doc_id long, n_bytes long, n_tokens long")
