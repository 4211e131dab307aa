"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.ledgers import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


class TextGenerator(random.Random):
    """A seeded random text generator."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(
        self, text: str, num_edits: int, replacements: Sequence[str] = ()
    ) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(replacements or self.words(1))
        return " ".join(words)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def collect_in_id_order(df: DataFrame, *columns: str) -> list:
    """Collect values in ascending ``doc_id`` order, as tuples if several columns are given."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    values = [tuple(row[name] for name in columns) for row in rows]
    return values if len(columns) > 1 else [value for (value,) in values]


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write the given tables to a data folder as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
