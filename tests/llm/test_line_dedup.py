"""Tests for line deduplication: parity with an in-memory reference, and run appends, compaction and replay."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from packhouse.distributed import joins
from packhouse.llm import queries
from packhouse.llm.line_dedup import (
    count_lines,
    dedup_batch,
    dedup_lines,
    drop_frequent_lines,
)
from packhouse.llm.line_runs import LineRuns
from packhouse.sources import folders
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    plan_of,
    generate_text,
)

LINE_VARIANTS = (
    "Menu",
    " MENU\t",
    "menu\r",
    "\vmenu\f",
    "\xa0menu",
    "É",
    "é",
    "K",
    "K",
    "İ",
    "a  b",
    "a b",
    "",
    " ",
)


def key_of(line: str) -> bytes:
    return line.encode().strip(b" \t\n\v\f\r").lower()


def reference_dedup(texts: list[str | None], min_docs: int) -> list[tuple]:
    lines_per_doc = [(text or "").split("\n") for text in texts]
    doc_frequencies = Counter(
        key for lines in lines_per_doc for key in set(map(key_of, lines)) if key
    )
    retained_per_doc = [
        [line for line in lines if doc_frequencies[key_of(line)] < min_docs]
        for lines in lines_per_doc
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(lines_per_doc, retained_per_doc)
    ]


def generate_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    lines = [*LINE_VARIANTS, *(generate_text(line_seed, 3) for line_seed in range(120))]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(n_texts)]


def collect_in_id_order(df) -> list[tuple]:
    return [
        tuple(row)
        for row in df.orderBy("doc_id").select("text", "n_lines", "n_dropped").collect()
    ]


@pytest.mark.parametrize(("min_docs", "n_batches"), [(1, 1), (4, 5)])
def test_edge_case_texts_and_skewed_key_match_reference(
    spark_at_scale, monkeypatch, min_docs, n_batches
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed_text = "\n".join(f"line {i % 30_000}\nmenu" for i in range(40_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_texts(0, 90),
        skewed_text,
        "only here\n" * 50,
        *["all\nlost"] * 4,
        *["just kept"] * 3,
    ]
    deduped = dedup_lines(
        documents(spark_at_scale, texts), min_docs=min_docs, n_batches=n_batches
    )
    assert collect_in_id_order(deduped) == reference_dedup(texts, min_docs)


def test_query_matches_reference_sql_without_python_udfs(spark, medium_tables):
    result = queries.document_lines(spark, medium_tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = {
            row[0]: row for row in connection.sql(queries.DOCUMENT_LINES_SQL).fetchall()
        }
    assert index_by_id(result) == expected and any(
        n_dropped for _, _, n_dropped, _ in expected.values()
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(result))


def test_handles_null_and_duplicate_ids_duplicate_rows_and_column_collisions(spark):
    docs = documents(
        spark, ["a\nb", "a\nb", "c\nA", "b\nd", None], [1, 1, 1, None, None]
    )
    docs = docs.withColumns(
        {"n_lines": F.lit("old"), "place": F.lit("mine"), "row_high": F.lit(5)}
    )
    deduped = dedup_lines(docs, min_docs=3, n_batches=2)
    assert deduped.columns == [*docs.columns, "n_dropped"]
    assert sorted(
        deduped.select("text", "n_lines", "n_dropped", "place", "row_high").collect()
    ) == [
        (*values, "mine", 5)
        for values in [("", 1, 0), ("", 2, 2), ("", 2, 2), ("c", 2, 1), ("d", 2, 1)]
    ]


def test_empty_input_returns_no_rows_and_empty_runs_drop_no_lines(spark, output):
    assert dedup_lines(documents(spark, []), n_batches=2).collect() == []
    assert collect_in_id_order(
        drop_frequent_lines(documents(spark, ["a\nb"]), LineRuns(spark, output))
    ) == [("a\nb", 2, 0)]


def test_counts_accumulate_across_compaction_replays_and_failure(spark, tmp_path):
    def open_runs(min_docs=4):
        return LineRuns(spark, str(tmp_path / "the crawl's runs"), min_docs, fan_in=2)

    batches = [generate_texts(seed, 15) for seed in range(7)]
    for batch_id, texts in enumerate(batches):
        if batch_id == 5:
            failing_docs = (
                documents(spark, texts)
                .repartition(2)
                .where(F.assert_true(F.rand() < 0).isNull())
            )
            with pytest.raises(PySparkException):
                count_lines(failing_docs, open_runs(), batch_id)
        for _ in ("added", "replayed"):
            count_lines(documents(spark, texts), open_runs(), batch_id)
    assert [(run.level, run.last_batch) for run in open_runs().runs()] == [
        (2, 3),
        (1, 5),
        (0, 6),
    ]

    texts = [text for batch in batches for text in batch]
    assert collect_in_id_order(
        drop_frequent_lines(documents(spark, texts), open_runs())
    ) == reference_dedup(texts, 4)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="stopped counting"):
        open_runs(min_docs=5).runs()


def test_batch_writes_only_sorted_below_threshold_hashes_without_shuffling_runs(
    spark, output
):
    runs = LineRuns(spark, output, min_docs=2)
    count_lines(documents(spark, ["menu", "menu\nonce"]), runs, 0)
    count_lines(
        documents(spark, ["\n".join(["Menu", "once", *map(str, range(98))])]), runs, 1
    )
    hashes_per_file = [
        pq.read_table(path)["high"].to_pylist()
        for path in Path(runs.runs()[1].path).glob("*.parquet")
    ]
    assert sum(map(len, hashes_per_file)) == 99 and all(
        hashes == sorted(hashes) for hashes in hashes_per_file
    )
    assert runs.frequent_hashes().count() == 2

    plan = plan_of(
        runs.without_settled(spark.range(9).selectExpr("id AS high", "id AS low"))
    )
    assert (
        len(re.findall("SortMergeJoin .*LeftAnti", plan)) == 2
        and plan.count("Exchange") == 1
    )


def test_frequent_line_lookup_does_not_shuffle_runs(spark, spark_at_scale, output):
    for batch_id, texts in enumerate(
        [["in all\nin two", "early", "early", "early"], ["in all\nin two"], ["in all"]]
    ):
        count_lines(
            documents(spark, texts), LineRuns(spark, output, min_docs=3), batch_id
        )
    runs = LineRuns(spark_at_scale, output, min_docs=3)
    deduped = drop_frequent_lines(
        documents(spark_at_scale, ["in all\nin two\nearly\nnew\nin all"]), runs
    )
    assert collect_in_id_order(deduped) == [("in two\nnew", 5, 3)]

    plan = plan_of(
        runs.frequent_among(
            spark_at_scale.range(9).selectExpr("id % 2 AS high", "id % 3 AS low")
        )
    )
    assert (
        len(re.findall("SortMergeJoin .*LeftOuter", plan))
        == plan.count("Bucketed: true")
        == 3
    )
    assert plan.rindex("Exchange") < plan.index("FileScan")


def test_restarted_stream_deduplicates_each_batch_using_cumulative_counts(
    spark, tmp_path
):
    batches = [generate_texts(seed, 25) for seed in range(3)]
    runs_path = str(tmp_path / "runs")
    results = []
    for texts in batches:
        documents(spark, texts).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), "append"
        )

    def process_batch(docs, batch_id):
        results.append(
            collect_in_id_order(
                dedup_batch(
                    docs, LineRuns(docs.sparkSession, runs_path, 4, fan_in=2), batch_id
                )
            )
        )
        if len(results) == 2:
            raise RuntimeError("stopped by the test")

    reader = spark.readStream.schema("doc_id long, text string").option(
        "maxFilesPerTrigger", 1
    )
    writer = (
        reader.parquet(str(tmp_path / "inbox"))
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    texts = [text for batch in batches for text in batch]
    assert results == [
        reference_dedup(texts[:end], 4)[-25:] for end in (25, 50, 50, 75)
    ]


def test_deletes_only_merged_runs_created_by_current_application(
    spark, output, monkeypatch
):
    runs = LineRuns(spark, output, min_docs=2, fan_in=2)
    count_lines(documents(spark, ["menu\na"]), runs, 0)
    [previous_run] = runs.runs()
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    count_lines(documents(spark, ["menu\nb"]), runs, 1)
    assert runs.discard_merged() == [previous_run.path]
    assert sorted(map(str, Path(output).glob("*/load=*"))) == [
        previous_run.path,
        runs.runs()[0].path,
    ]
    assert runs.frequent_hashes().count() == 1
