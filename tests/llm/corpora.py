"""Small synthetic test corpora, and reference implementations for several operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from packhouse.llm.frames import literal_table

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ra", "ri", "to", "na", "mo", "shi", "tsu"),
    "sk": ("sk", "str", "vor", "gel", "und", "bry", "fj", "ø", "å", "ll"),
    "lu": ("lé", "ou", "eau", "que", "ç", "ion", "pe", "dè", "ai", "zu"),
}


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tTHREE",
    "one two three",
    "12 345 6,78 !!",
    "\x00 a\x00 a\x00\x00 a \x1c\x85  b",
    "Éé İı ẞß ΟΔΟΣ K é ́ 日本語のテキスト 😀😀 𐍈",
    "line\nline\n\n \n \nline\r\nline\r\n#*$%&|<>",
    "  two  spaces   and ▁marks▁ ▁ at the end  ",
    "<s> </s> <unk> <0x41> <|endoftext|> it's a.,b x.'s e.g. y,́ z's.",
    "x" * 20_000,
    "again and again " * 2_000,
    generate_text(0, 60_000),
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from the texts, numbered from 0 unless ``ids`` is given."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return literal_table(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan_of(df)
    )
