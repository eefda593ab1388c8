"""From raw documents to token ids in training order.

Each stage takes all that the one before kept and is written as Parquet before the
next begins. All but the last return the columns of the documents. Mixing adds each row's
position and writes the rows in training order; the token ids carry their place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windledger.llm.bpe import tokenize
from windledger.llm.mixing import in_training_order
from windledger.llm.secret_scan import mask_secrets
from windledger.llm.simhash import keep_one_of_each_group
from windledger.llm.tables import read_table, saved
from windledger.llm.toxicity import reject_toxic

STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", in_training_order),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents below ``base_dir``."""
    documents = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, base_dir), name.replace(" ", "-"))
    return documents
