"""Documents dealt into blocks of bounded size, for operators that look up corpus-wide facts.

Each block gathers its distinct keys (lines, words); facts about them are worked out over the whole corpus and sent
back to the blocks that hold the key, once a block.  A key found everywhere thus costs one row a block, not one an
occurrence, and documents look facts up in small local arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aistrail.operators.numbering import unused_name


def with_block(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, str]:
    """The documents with a block number that depends on their id alone, and the new column's name.

    There are as many blocks as the texts fill at ``block_bytes`` each, so blocks stay small at any corpus size.
    """
    name = unused_name(docs, "block")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn(name, F.pmod(F.xxhash64("doc_id"), F.lit(total // block_bytes + 1)).cast("int")), name
