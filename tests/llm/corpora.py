"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.sources.outputs import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ko ku ta to mi na no shi ra ri yu".split(),
    "el": "el la é ou on les que ai eur ent ç re".split(),
    "zh": "ж ш ко ра но ты вы ли ст я ов ен".split(),
    "xq": "xq zw qj vx wz jj gb pf fg dv bw hx".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "anchor block carried count digest group home kept n_words node part position score start term".split()


def generate_prose(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate random text in lines of up to twelve words, each ending in a full stop."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, documents: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a three-partition DataFrame with extra conflicting columns from an ID-to-text mapping or partial rows."""
    rows = documents.items() if isinstance(documents, Mapping) else documents
    return with_conflicting_columns(
        create_small_table(spark, list(rows), DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
